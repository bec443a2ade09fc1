-- uses: scenario_grid
-- replaces: scenarios by planned_scenarios
SELECT * EXCLUDE (item_id, store_id) FROM scenario_grid
