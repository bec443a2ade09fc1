SELECT
    nullif(order_id, '') AS order_id,
    CASE WHEN item_number = floor(item_number) THEN try_cast(item_number AS INTEGER) END
        AS order_item_id,
    nullif(product_id, '') AS product_id,
    nullif(seller_id, '') AS seller_id,
    {number: price} AS price,
    {number: freight_value} AS freight_value
FROM (SELECT *, {number: order_item_id} AS item_number FROM order_items)
