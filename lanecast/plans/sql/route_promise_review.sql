-- uses: order_rollup
SELECT
    seller_state,
    customer_state,
    count(*) AS orders,
    avg(late_delivery) AS late_delivery_rate,
    avg(promised_lead_days) AS avg_promised_days,
    ceil(list_sort(list(actual_delivery_days))[(95 * count(*) + 99) // 100])::BIGINT AS days_needed,
    days_needed - avg_promised_days AS shortfall_days
FROM order_rollup
GROUP BY 1, 2
