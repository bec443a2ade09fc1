-- uses: kept_lines
WITH filled AS (
    SELECT
        *,
        coalesce(product_weight_g, (SELECT median(product_weight_g) FROM kept_lines)) AS weight,
        coalesce(volume_cm3, (SELECT median(volume_cm3) FROM kept_lines)) AS volume,
        epoch(order_purchase_timestamp) AS purchased,
        epoch(order_approved_at) AS approved,
        epoch(order_delivered_customer_date) AS delivered,
        epoch(order_estimated_delivery_date) AS promised
    FROM kept_lines
)
SELECT
    * EXCLUDE (weight, volume, purchased, approved, delivered, promised) REPLACE (
        CASE WHEN weight < 0 THEN 0 ELSE weight END AS product_weight_g,
        CASE WHEN volume < 0 THEN 0 ELSE volume END AS volume_cm3
    ),
    (delivered > promised)::INTEGER AS late_delivery,
    order_purchase_timestamp::DATE AS purchase_date,
    greatest((promised - purchased) / 86400, 1) AS promised_lead_days,
    CASE WHEN approved < purchased THEN 0 ELSE (approved - purchased) / 3600 END
        AS approval_lag_hours,
    (delivered - purchased) / 86400 AS actual_delivery_days,
    (delivered - promised) / 86400 AS delivery_slip_days,
    freight_value / greatest(price, 1) AS freight_ratio
FROM filled
