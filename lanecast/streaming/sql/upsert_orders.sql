-- uses: typed_orders, newest_updates
SELECT * FROM newest_updates
UNION ALL
SELECT *, NULL, NULL FROM typed_orders ANTI JOIN newest_updates USING (order_id)
