-- The what-if cases that the grid applies. The planning sweep replaces them.
SELECT scenario, d::DOUBLE AS d, f::DOUBLE AS f, s::DOUBLE AS s
FROM (VALUES
    ('Base Case', 1, 1, 1),
    ('Demand Spike +15%', 1.15, 1, 1),
    ('Freight Shock +20%', 1, 1.2, 1),
    ('Delivery Slowdown +10%', 1, 1, 1.1),
    ('Combined Disruption', 1.15, 1.2, 1.1),
    ('Regional Rebalance', 0.98, 1.04, 0.84)
) AS standard (scenario, d, f, s)
