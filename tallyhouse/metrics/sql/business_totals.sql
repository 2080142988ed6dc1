-- The eleven metrics that are not cumulative, over everything.
-- uses: fct_orders, fct_order_items
SELECT *, total_revenue - total_expense AS total_profit
FROM (
    SELECT
        sum(gross_item_sales_amount) AS total_revenue,
        count(DISTINCT customer_key) AS total_customers,
        total_revenue::DOUBLE / nullif(total_customers, 0) AS average_revenue_per_customer
    FROM fct_orders
)
POSITIONAL JOIN (
    SELECT
        sum(supplier_cost) AS total_expense,
        sum(net_item_sales_amount) AS total_supplier_revenue,
        sum(gross_item_sales_amount) AS total_supplier_gross_revenue,
        sum(quantity)::BIGINT AS total_items_sold,
        sum(gross_item_sales_amount) AS total_gross_sales,
        avg(gross_item_sales_amount) AS average_gross_sales,
        total_items_sold / nullif(total_gross_sales::DOUBLE, 0) AS average_items_per_sale
    FROM fct_order_items
)
