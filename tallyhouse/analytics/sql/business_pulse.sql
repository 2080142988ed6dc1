-- Dated orders joined to customers, by month and region and by month alone.
-- uses: fct_orders, dim_customers
WITH dated AS (
    SELECT
        *,
        date_trunc('month', order_date)::DATE AS order_month,
        order_date = min(order_date) OVER (PARTITION BY customer_key) AS is_first
    FROM fct_orders
    WHERE order_date IS NOT NULL
)
SELECT
    order_month,
    grouping(region) = 1 AS is_total,
    region,
    count(*) AS order_count,
    count(*) FILTER (is_high_priority) AS high_priority_orders,
    sum(gross_item_sales_amount) AS total_revenue,
    count(DISTINCT customer_key) AS total_customers,
    count(DISTINCT customer_key) FILTER (is_first) AS new_customers
FROM dated LEFT JOIN dim_customers USING (customer_key)
GROUP BY GROUPING SETS ((order_month, region), (order_month))
