-- The order metrics since 2024 by month and status.
-- uses: fct_orders
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    status_code AS order_status_code,
    sum(gross_item_sales_amount) AS total_revenue,
    count(DISTINCT customer_key) AS total_customers,
    total_revenue::DOUBLE / nullif(total_customers, 0) AS average_revenue_per_customer
FROM fct_orders
WHERE order_date >= DATE '2024-01-01'
GROUP BY order_month, order_status_code
