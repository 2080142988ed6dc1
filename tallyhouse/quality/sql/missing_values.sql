-- Orders without a key and items without a supplier nation.
-- uses: stg_orders, fct_order_items
SELECT
    'stg_orders' AS model, 'order_key' AS column_name, order_key, customer_key, order_date,
    NULL AS supplier_key, total_price AS amount
FROM stg_orders
WHERE order_key IS NULL
UNION ALL
SELECT
    'fct_order_items', 'nation_key', order_key, customer_key, order_date,
    supplier_key, gross_item_sales_amount
FROM fct_order_items
WHERE nation_key IS NULL
