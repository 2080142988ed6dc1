-- The 22 checks on the raw tables.
-- uses: orphaned_keys, unlisted_codes
WITH key_values(table_name, column_name, severity, found) AS (
    SELECT 'raw_region', 'r_regionkey', 'warn', list(r_regionkey) FROM raw_region
    UNION ALL SELECT 'raw_nation', 'n_nationkey', 'warn', list(n_nationkey) FROM raw_nation
    UNION ALL SELECT 'raw_customer', 'c_custkey', 'warn', list(c_custkey) FROM raw_customer
    UNION ALL SELECT 'raw_supplier', 's_suppkey', 'warn', list(s_suppkey) FROM raw_supplier
    UNION ALL SELECT 'raw_part', 'p_partkey', 'warn', list(p_partkey) FROM raw_part
    UNION ALL SELECT 'raw_orders', 'o_orderkey', 'error', list(o_orderkey) FROM raw_orders
),
counted(table_name, column_name, check_type, severity, failures) AS (
    SELECT table_name, column_name, 'not_null', severity, len(found) - list_count(found)
    FROM key_values
    UNION ALL
    SELECT
        table_name, column_name, 'unique', severity,
        len([n FOR n IN map_values(list_histogram(found)) IF n > 1])
    FROM key_values
    UNION ALL
    SELECT table_name, column_name, 'relationships', 'error', sum(n_records)
    FROM (
        VALUES ('raw_nation', 'n_regionkey'), ('raw_supplier', 's_nationkey'),
            ('raw_partsupp', 'ps_partkey'), ('raw_partsupp', 'ps_suppkey'),
            ('raw_orders', 'o_custkey'), ('raw_lineitem', 'l_orderkey'),
            ('raw_lineitem', 'l_partkey'), ('raw_lineitem', 'l_suppkey')
    ) AS declared(table_name, column_name)
    LEFT JOIN orphaned_keys USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'raw_lineitem', column_name, 'accepted_values', severity, count(found_value)
    FROM (VALUES ('l_returnflag', 'warn'), ('l_linestatus', 'error')) AS _(column_name, severity)
    LEFT JOIN unlisted_codes USING (column_name)
    GROUP BY ALL
)
SELECT
    * REPLACE (ifnull(failures, 0)::BIGINT AS failures),
    if(failures > 0, severity, 'pass') AS status
FROM counted
