-- uses: scenario_grid
SELECT
    category,
    {round2: sum(amount) FILTER (scenario = 'Base Case')} AS base_case,
    {round2: sum(amount) FILTER (scenario = 'Demand Spike +15%')} AS demand_spike,
    {round2: sum(amount) FILTER (scenario = 'Freight Shock +20%')} AS freight_shock,
    {round2: sum(amount) FILTER (scenario = 'Delivery Slowdown +10%')} AS delivery_slowdown,
    {round2: sum(amount) FILTER (scenario = 'Combined Disruption')} AS combined_disruption,
    {round2: sum(amount) FILTER (scenario = 'Regional Rebalance')} AS regional_rebalance
FROM (SELECT category, scenario, scenario_revenue_at_risk AS amount FROM scenario_grid)
GROUP BY 1
