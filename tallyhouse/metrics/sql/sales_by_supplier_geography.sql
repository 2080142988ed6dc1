-- Item metrics by quarter and the supplier's geography.
-- uses: fct_order_items, dim_suppliers
SELECT
    date_trunc('quarter', order_date)::DATE AS order_quarter,
    region AS supplier_region,
    nation AS supplier_nation,
    sum(gross_item_sales_amount) AS total_supplier_gross_revenue,
    sum(net_item_sales_amount) AS total_supplier_revenue,
    sum(supplier_cost) AS total_expense,
    sum(quantity)::BIGINT AS total_items_sold
FROM fct_order_items LEFT JOIN dim_suppliers USING (supplier_key)
GROUP BY ALL
