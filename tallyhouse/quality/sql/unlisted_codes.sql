-- The values outside the five lists of accepted ones.
-- uses: stg_line_items, dim_customers
SELECT table_name, column_name, found_value, count(*) AS n_records
FROM (
    SELECT 'raw_lineitem', 'l_returnflag', l_returnflag, ['R', 'A'] FROM raw_lineitem
    UNION ALL
    SELECT 'raw_lineitem', 'l_linestatus', l_linestatus, ['P', 'F', 'O'] FROM raw_lineitem
    UNION ALL
    SELECT 'stg_line_items', 'return_flag', return_flag, ['returned', 'accepted']
    FROM stg_line_items
    UNION ALL
    SELECT 'stg_line_items', 'status_code', status_code, ['returned', 'billed', 'shipped']
    FROM stg_line_items
    UNION ALL
    SELECT 'dim_customers', 'region', region, ['AFRICA', 'MIDDLE EAST', 'ASIA', 'EUROPE', 'AMERICA']
    FROM dim_customers
) AS found(table_name, column_name, found_value, accepted)
WHERE NOT list_contains(accepted, found_value)
GROUP BY ALL
