-- Lines and their failures by day of load.
WITH graded AS (
    SELECT
        loaded_at::DATE AS load_date,
        l_orderkey IS NOT NULL AND NOT EXISTS (FROM raw_orders WHERE o_orderkey = l_orderkey)
            AS no_order,
        l_partkey IS NOT NULL AND NOT EXISTS (FROM raw_part WHERE p_partkey = l_partkey) AS no_part,
        l_suppkey IS NOT NULL AND NOT EXISTS (FROM raw_supplier WHERE s_suppkey = l_suppkey)
            AS no_supplier,
        l_linestatus NOT IN ('P', 'F', 'O') AS bad_status,
        l_returnflag NOT IN ('R', 'A') AS odd_flag
    FROM raw_lineitem
)
SELECT
    load_date,
    count(*) AS line_count,
    count(*) FILTER (no_order) AS unknown_orders,
    count(*) FILTER (no_part) AS unknown_parts,
    count(*) FILTER (no_supplier) AS unknown_suppliers,
    count(*) FILTER (bad_status) AS bad_statuses,
    count(*) FILTER (odd_flag) AS flag_warnings,
    count(*) FILTER (no_order OR no_part OR no_supplier OR bad_status) AS quarantined
FROM graded
GROUP BY ALL
