-- The order metrics at each grain.
-- uses: fct_orders
SELECT
    grain,
    date_trunc(grain, order_date)::DATE AS period_start,
    sum(gross_item_sales_amount) AS total_revenue,
    count(DISTINCT customer_key) AS total_customers,
    total_revenue::DOUBLE / nullif(total_customers, 0) AS average_revenue_per_customer
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM fct_orders)
GROUP BY grain, period_start
