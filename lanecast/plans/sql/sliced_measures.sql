-- uses: inventory_exposure, recursive_forecast, scenario_grid, ranked_predictions, action_queue
WITH slices (slicer, v) AS (
    SELECT 'all', 'all'
    UNION SELECT 'category', category FROM inventory_exposure
    UNION SELECT 'state', state_id FROM inventory_exposure
    UNION SELECT 'risk_level', risk_level FROM inventory_exposure
    UNION SELECT 'scenario', scenario FROM scenario_grid
),
kept AS (
    SELECT slicer, v, series_id, inventory_exposure_score
    FROM slices
    JOIN inventory_exposure ON v = CASE slicer
        WHEN 'category' THEN category
        WHEN 'state' THEN state_id
        WHEN 'risk_level' THEN risk_level
        ELSE v
    END
),
of_lanes AS (SELECT slicer, v, avg(inventory_exposure_score) AS score FROM kept GROUP BY ALL),
of_forecast AS (
    SELECT slicer, v, sum(forecast_revenue) AS revenue, sum(forecast_units) AS units
    FROM kept
    JOIN recursive_forecast USING (series_id)
    GROUP BY ALL
),
of_cases AS (
    SELECT slicer, v, sum(scenario_revenue_at_risk) AS at_risk
    FROM kept
    JOIN scenario_grid USING (series_id)
    WHERE slicer <> 'scenario' OR scenario = v
    GROUP BY ALL
),
of_orders AS (
    SELECT slicer, v, avg(delivery_risk_score) AS risk
    FROM slices
    JOIN ranked_predictions ON v = CASE slicer
        WHEN 'category' THEN product_category_name_english
        WHEN 'state' THEN customer_state
        WHEN 'risk_level' THEN risk_level
        ELSE v
    END
    GROUP BY ALL
)
SELECT
    slicer,
    v AS slice_value,
    revenue AS forecast_revenue_28d,
    units AS forecast_units_28d,
    score AS avg_inventory_exposure,
    if(
        slicer = 'risk_level' AND v <> 'High',
        0,
        (SELECT count(*) FROM action_queue WHERE risk_level = 'High')
    ) AS high_risk_actions,
    risk AS avg_delivery_risk,
    at_risk AS scenario_revenue_at_risk
FROM slices
LEFT JOIN of_lanes USING (slicer, v)
LEFT JOIN of_forecast USING (slicer, v)
LEFT JOIN of_cases USING (slicer, v)
LEFT JOIN of_orders USING (slicer, v)
