-- uses: state_late_rates
-- replaces: current_orders by upsert_orders
SELECT * FROM state_late_rates
