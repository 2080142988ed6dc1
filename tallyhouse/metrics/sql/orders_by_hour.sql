-- The order metrics by the hour of the order time.
-- uses: fct_orders
SELECT
    date_trunc('hour', order_time) AS order_hour,
    sum(gross_item_sales_amount) AS total_revenue,
    count(DISTINCT customer_key) AS total_customers,
    total_revenue::DOUBLE / nullif(total_customers, 0) AS average_revenue_per_customer
FROM fct_orders
GROUP BY order_hour
