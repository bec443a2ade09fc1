-- uses: daily_demand
-- replaces: current_orders by upsert_orders
SELECT * FROM daily_demand
