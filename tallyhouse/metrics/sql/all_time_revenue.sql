-- Each calendar day with all orders up to it.
-- uses: calendar_days, fct_orders
SELECT date_day, sum(gross_item_sales_amount) AS cumulative_revenue_total
FROM calendar_days JOIN fct_orders ON order_date <= date_day
GROUP BY ALL
