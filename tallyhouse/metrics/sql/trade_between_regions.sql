-- Item metrics through order, customer and supplier at once.
-- uses: fct_order_items, fct_orders, dim_customers, dim_suppliers
SELECT
    status_label AS order_status_label,
    dim_customers.region AS customer_region,
    dim_suppliers.region AS supplier_region,
    sum(quantity)::BIGINT AS total_items_sold,
    sum(item.gross_item_sales_amount) AS total_gross_sales,
    avg(item.gross_item_sales_amount) AS average_gross_sales
FROM fct_order_items AS item
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_suppliers USING (supplier_key)
LEFT JOIN fct_orders USING (order_key)
GROUP BY ALL
