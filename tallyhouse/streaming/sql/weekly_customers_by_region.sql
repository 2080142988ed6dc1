-- Each calendar day with the known customers' orders of its last seven days.
-- uses: calendar_days, dim_customers
SELECT date_day, region, count(DISTINCT customer_key) AS weekly_customers
FROM raw_orders
JOIN dim_customers ON customer_key = o_custkey
JOIN calendar_days ON o_orderdate BETWEEN date_day - 6 AND date_day
GROUP BY ALL
