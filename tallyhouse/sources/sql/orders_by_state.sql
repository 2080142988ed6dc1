-- The raw orders as extracted (state 0) and after each of the three change loads.
WITH winners AS (
    FROM (SELECT unnest([1, 2, 3]) AS state, * FROM orders_changes)
    WHERE load_no <= state
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, o_orderkey ORDER BY load_no DESC, change_id DESC
    )
)
FROM (SELECT unnest([0, 1, 2, 3]) AS state, * FROM raw_orders)
ANTI JOIN winners USING (state, o_orderkey)
UNION ALL
SELECT * EXCLUDE (change_id, load_no, op) FROM winners WHERE op <> 'D'
