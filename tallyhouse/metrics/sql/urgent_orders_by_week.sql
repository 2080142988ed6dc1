-- The weekly order metrics under three filters.
-- uses: fct_orders, dim_customers
SELECT
    date_trunc('week', order_date)::DATE AS order_week,
    sum(gross_item_sales_amount) AS total_revenue,
    count(DISTINCT customer_key) AS total_customers,
    total_revenue::DOUBLE / nullif(total_customers, 0) AS average_revenue_per_customer
FROM fct_orders JOIN dim_customers USING (customer_key)
WHERE priority_code IN ('1-URGENT', '2-HIGH')
    AND region IN ('EUROPE', 'ASIA')
    AND order_week >= DATE '2024-01-01'
GROUP BY order_week
