-- uses: typed_updates
SELECT *
FROM typed_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
