-- uses: typed_updates, newest_updates
SELECT
    order_id,
    update_id,
    changed_at,
    order_status,
    update_count,
    (slip > 0)::INTEGER AS late_delivery,
    slip AS delivery_slip_days
FROM (
    SELECT
        *,
        CASE WHEN order_status = 'delivered' THEN
            (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400
        END AS slip
    FROM newest_updates
)
JOIN (
    SELECT order_id, count(DISTINCT update_id) AS update_count FROM typed_updates GROUP BY 1
) USING (order_id)
