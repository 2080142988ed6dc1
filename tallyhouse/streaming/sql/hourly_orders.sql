-- The distinct order rows by the hour of their order time.
SELECT
    date_trunc('hour', o_ordertime) AS order_hour,
    count(*) AS order_count,
    count(*) FILTER (o_orderpriority IN ('1-URGENT', '2-HIGH')) AS high_priority_orders,
    count(*) FILTER (loaded_at > o_ordertime + INTERVAL 24 HOUR) AS late_orders,
    sum(o_totalprice) AS total_price
FROM (SELECT DISTINCT * FROM raw_orders WHERE o_ordertime IS NOT NULL)
GROUP BY ALL
