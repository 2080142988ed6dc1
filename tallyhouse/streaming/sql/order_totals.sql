-- The totals of the distinct lines of each order key that both tables have.
WITH heads AS (
    SELECT o_orderkey AS order_key, max(o_orderdate) AS order_date FROM raw_orders GROUP BY ALL
)
SELECT
    order_key,
    order_date,
    count(*) AS line_count,
    count(*) FILTER (l_returnflag IS DISTINCT FROM 'A') AS return_count,
    sum(l_extendedprice)::DECIMAL(24, 2) AS gross_item_sales_amount
FROM (SELECT DISTINCT * FROM raw_lineitem) JOIN heads ON order_key = l_orderkey
GROUP BY ALL
