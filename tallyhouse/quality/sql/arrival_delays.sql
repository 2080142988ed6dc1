-- Dated orders by their delay, with the share of orders whose delay is no longer.
SELECT
    delay_days,
    count(*) AS order_count,
    sum(o_totalprice) AS total_price,
    max(share) AS share_arrived
FROM (
    SELECT
        o_totalprice,
        (loaded_at::DATE - o_orderdate)::INT AS delay_days,
        cume_dist() OVER (ORDER BY delay_days) AS share
    FROM raw_orders
    WHERE o_orderdate IS NOT NULL
)
GROUP BY delay_days
