-- The order rows that the lines are built from. Statements about updates replace them.
-- uses: typed_orders
SELECT * FROM typed_orders
