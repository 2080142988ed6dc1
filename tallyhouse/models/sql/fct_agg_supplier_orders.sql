-- Items joined to suppliers, by the supplier's attributes.
-- uses: fct_order_items, dim_suppliers
SELECT
    supplier_key, supplier_name, nation, region,
    count(DISTINCT order_key) AS total_orders,
    count(*) AS total_order_items,
    sum(gross_item_sales_amount) AS total_gross_sales,
    sum(net_item_sales_amount) AS total_net_sales,
    sum(supplier_cost * quantity) AS total_supplier_cost,
    total_gross_sales - total_supplier_cost AS gross_margin
FROM fct_order_items JOIN dim_suppliers USING (supplier_key)
GROUP BY supplier_key, supplier_name, nation, region
