-- uses: typed_products
SELECT
    product_id,
    coalesce(nullif(product_category_name_english, ''), 'unknown') AS product_category_name_english,
    product_weight_g,
    coalesce(product_length_cm, 0) * coalesce(product_height_cm, 0) * coalesce(product_width_cm, 0)
        AS volume_cm3
FROM typed_products
LEFT JOIN category_translation USING (product_category_name)
