-- Each requested day with the orders of its last twelve months, by nation.
-- uses: calendar_days, fct_orders, dim_customers
SELECT date_day, nation, sum(gross_item_sales_amount) AS cumulative_revenue_ttm
FROM fct_orders
LEFT JOIN dim_customers USING (customer_key)
JOIN calendar_days ON order_date <= date_day AND order_date > date_day - INTERVAL 12 MONTH
WHERE date_day >= DATE '2024-01-01'
GROUP BY ALL
