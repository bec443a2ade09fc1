-- uses: forecast_seed
WITH RECURSIVE steps AS (
    SELECT series_id, 0 AS step, units FROM forecast_seed
    UNION ALL
    SELECT series_id, step + 1, list_append(units, {blend: units}) FROM steps WHERE step < 28
)
SELECT
    last_date + step AS date,
    series_id,
    category,
    state_id AS store_id,
    state_id,
    {round2: steps.units[-1]} AS forecast_units,
    {round2: steps.units[-1] * price} AS forecast_revenue,
    {round2: steps.units[-1] * price * freight_ratio} AS forecast_freight,
    {round2: price} AS avg_price
FROM steps
JOIN forecast_seed USING (series_id)
WHERE step > 0
