-- Each calendar day with the orders of its last month.
-- uses: calendar_days, fct_orders
SELECT date_day, count(DISTINCT customer_key) AS monthly_customers
FROM calendar_days
JOIN fct_orders ON order_date <= date_day AND order_date > date_day - INTERVAL 1 MONTH
GROUP BY ALL
