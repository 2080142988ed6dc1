-- The streamed item fact ends up as the rebuilt one.
-- uses: fct_order_items
SELECT
    order_item_key, order_key, order_date, customer_key, part_key, supplier_key,
    supplier_cost, gross_item_sales_amount, net_item_sales_amount
FROM fct_order_items
