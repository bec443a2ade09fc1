-- uses: order_rollup, order_features, category_codes, chronological_split
SELECT
    order_id,
    {filled: r.item_count::DOUBLE} AS item_count,
    {filled: r.total_price} AS total_price,
    {filled: r.total_freight} AS total_freight,
    {filled: r.avg_item_price} AS avg_item_price,
    {filled: f.freight_ratio} AS freight_ratio,
    {filled: f.price_log} AS price_log,
    {filled: f.freight_log} AS freight_log,
    {filled: r.product_weight_g} AS product_weight_g,
    {filled: r.volume_cm3} AS volume_cm3,
    {filled: r.promised_lead_days} AS promised_lead_days,
    {filled: f.approval_lag_hours} AS approval_lag_hours,
    purchase_month,
    purchase_day_of_week,
    purchase_hour,
    is_weekend_purchase,
    is_cross_state,
    c.code AS customer_state_code,
    s.code AS seller_state_code,
    p.code AS product_category_name_english_code,
    late_delivery,
    split
FROM order_rollup r
JOIN order_features f USING (order_id)
JOIN chronological_split USING (order_id)
JOIN category_codes c ON c.column_name = 'customer_state' AND c.value = customer_state
JOIN category_codes s ON s.column_name = 'seller_state' AND s.value = seller_state
JOIN category_codes p
    ON p.column_name = 'product_category_name_english' AND p.value = product_category_name_english
