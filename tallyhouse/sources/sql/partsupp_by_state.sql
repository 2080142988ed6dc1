-- The raw offers as extracted (state 0) and after each of the three change loads.
WITH winners AS (
    FROM (SELECT unnest([1, 2, 3]) AS state, * FROM partsupp_changes)
    WHERE load_no <= state
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, ps_partkey, ps_suppkey ORDER BY load_no DESC, change_id DESC
    )
)
FROM (SELECT unnest([0, 1, 2, 3]) AS state, * FROM raw_partsupp)
ANTI JOIN winners USING (state, ps_partkey, ps_suppkey)
UNION ALL
SELECT * EXCLUDE (change_id, load_no, op) FROM winners WHERE op <> 'D'
