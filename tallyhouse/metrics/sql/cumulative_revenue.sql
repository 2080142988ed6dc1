-- Each calendar day with the orders of its last twelve months.
-- uses: calendar_days, fct_orders
SELECT date_day, sum(gross_item_sales_amount) AS cumulative_revenue_ttm
FROM calendar_days
JOIN fct_orders ON order_date <= date_day AND order_date > date_day - INTERVAL 12 MONTH
GROUP BY ALL
