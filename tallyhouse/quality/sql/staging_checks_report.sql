-- The 20 checks on the staging views.
-- uses: stg_part_suppliers, stg_line_items, unlisted_codes, negative_amounts
WITH key_values(table_name, column_name, found) AS (
    SELECT 'stg_regions', 'region_key', list(r_regionkey::TEXT) FROM raw_region
    UNION ALL SELECT 'stg_nations', 'nation_key', list(n_nationkey::TEXT) FROM raw_nation
    UNION ALL SELECT 'stg_customers', 'customer_key', list(c_custkey::TEXT) FROM raw_customer
    UNION ALL SELECT 'stg_suppliers', 'supplier_key', list(s_suppkey::TEXT) FROM raw_supplier
    UNION ALL SELECT 'stg_parts', 'part_key', list(p_partkey::TEXT) FROM raw_part
    UNION ALL SELECT 'stg_orders', 'order_key', list(o_orderkey::TEXT) FROM raw_orders
    UNION ALL SELECT 'stg_line_items', 'order_item_key', list(order_item_key) FROM stg_line_items
    UNION ALL SELECT 'stg_part_suppliers', 'part_supplier_key', list(part_supplier_key)
        FROM stg_part_suppliers
),
counted(table_name, column_name, check_type, severity, failures) AS (
    SELECT table_name, column_name, 'not_null', 'error', len(found) - list_count(found)
    FROM key_values
    UNION ALL
    SELECT
        table_name, column_name, 'unique', 'error',
        len([n FOR n IN map_values(list_histogram(found)) IF n > 1])
    FROM key_values
    UNION ALL SELECT 'stg_orders', 'total_price', 'non_negative', 'error', count(*)
    FROM negative_amounts WHERE model = 'stg_orders'
    UNION ALL SELECT 'stg_suppliers', 'account_balance', 'non_negative', 'warn', count(*)
    FROM negative_amounts WHERE model = 'stg_suppliers'
    UNION ALL SELECT 'stg_line_items', 'return_flag', 'accepted_values', 'warn', count(*)
    FROM unlisted_codes WHERE column_name = 'return_flag'
    UNION ALL SELECT 'stg_line_items', 'status_code', 'accepted_values', 'error', count(*)
    FROM unlisted_codes WHERE column_name = 'status_code'
)
SELECT * REPLACE (ifnull(failures, 0) AS failures), if(failures > 0, severity, 'pass') AS status
FROM counted
