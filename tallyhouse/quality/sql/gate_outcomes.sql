-- The six checks of the two gates, hidden after a gate's first failure.
WITH counted(gate, position, found) AS (
    SELECT 'offers', 1, count(*) FROM raw_partsupp WHERE ps_supplycost < 0
    UNION ALL SELECT 'offers', 2, count(*) FROM raw_partsupp WHERE loaded_at > '2025-11-20 12:00'
    UNION ALL SELECT 'orders', 1, count(*) FROM raw_orders WHERE o_orderdate > '2025-11-20'
    UNION ALL SELECT 'orders', 2, count(o_orderkey)
    FROM (SELECT o_orderkey FROM raw_orders GROUP BY o_orderkey HAVING count(*) > 1)
    UNION ALL SELECT 'orders', 3, count(*) FROM raw_orders WHERE o_orderkey IS NULL
    UNION ALL SELECT 'orders', 4, count(o_custkey)
    FROM raw_orders ANTI JOIN raw_customer ON c_custkey = o_custkey
)
SELECT
    gate,
    position,
    if(position > stop, 'not_run', if(position = stop, 'fail', 'pass')) AS status,
    if(position > stop, NULL, found) AS failures,
    stop IS NULL AS published
FROM (SELECT *, min(position) FILTER (found > 0) OVER (PARTITION BY gate) AS stop FROM counted)
