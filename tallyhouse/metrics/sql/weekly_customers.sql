-- Each calendar day with the orders of its last seven days.
-- uses: calendar_days, fct_orders
SELECT date_day, count(DISTINCT customer_key) AS weekly_customers
FROM calendar_days JOIN fct_orders ON order_date BETWEEN date_day - 6 AND date_day
GROUP BY ALL
