SELECT
    nullif(product_id, '') AS product_id,
    nullif(product_category_name, '') AS product_category_name,
    {number: product_weight_g} AS product_weight_g,
    {number: product_length_cm} AS product_length_cm,
    {number: product_height_cm} AS product_height_cm,
    {number: product_width_cm} AS product_width_cm
FROM products
