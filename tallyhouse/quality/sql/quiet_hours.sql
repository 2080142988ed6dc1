-- Each past calendar day with its orders and the number of its hours that have none.
-- uses: calendar_days
SELECT
    date_day,
    count(o_ordertime) AS order_count,
    24 - count(DISTINCT hour(o_ordertime)) AS quiet_hours
FROM calendar_days LEFT JOIN raw_orders ON o_ordertime::DATE = date_day
WHERE date_day < DATE '2025-11-20'
GROUP BY date_day
