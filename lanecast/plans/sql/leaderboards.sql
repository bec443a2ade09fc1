-- uses: inventory_exposure, state_scorecard, seller_scorecard
WITH entries (board, position, name, score, amount) AS (
    SELECT 'lanes', position, series_id, inventory_exposure_score, revenue_at_risk
    FROM inventory_exposure
    WHERE position <= 12
    UNION ALL
    SELECT 'states', position, customer_state, avg_delivery_risk_score, total_revenue
    FROM state_scorecard
    WHERE position <= 20
    UNION ALL
    SELECT 'sellers', position, seller_id, avg_delivery_risk_score, total_revenue
    FROM seller_scorecard
    WHERE position <= 8
)
SELECT *, {tone: score} AS tone FROM entries
