-- The 23 checks on the intermediate tables, dimensions and facts.
-- uses: dim_parts, dim_suppliers, unlisted_codes, orphaned_keys, unreconciled_orders
WITH key_values(table_name, column_name, found) AS (
    SELECT 'int_order_items', 'order_item_key', list(order_item_key) FROM int_order_items
    UNION ALL SELECT 'int_customer_flags', 'customer_key', list(customer_key::TEXT)
        FROM int_customer_flags
    UNION ALL SELECT 'int_customer_tier', 'customer_key', list(customer_key::TEXT)
        FROM int_customer_tier
    UNION ALL SELECT 'int_part_suppliers_v1', 'part_supplier_key', list(part_supplier_key)
        FROM int_part_suppliers_v1
    UNION ALL SELECT 'int_part_suppliers_v2', 'part_supplier_key', list(part_supplier_key)
        FROM int_part_suppliers_v2
    UNION ALL SELECT 'dim_customers', 'customer_key', list(customer_key::TEXT) FROM dim_customers
    UNION ALL SELECT 'dim_suppliers', 'supplier_key', list(supplier_key::TEXT) FROM dim_suppliers
    UNION ALL SELECT 'dim_parts', 'part_key', list(part_key::TEXT) FROM dim_parts
    UNION ALL SELECT 'fct_orders', 'order_key', list(order_key::TEXT) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', 'order_item_key', list(order_item_key) FROM fct_order_items
),
counted(table_name, column_name, check_type, severity, failures) AS (
    SELECT table_name, column_name, 'not_null', 'error', len(found) - list_count(found)
    FROM key_values WHERE table_name <> 'int_customer_tier'
    UNION ALL
    SELECT
        table_name, column_name, 'unique', 'error',
        len([n FOR n IN map_values(list_histogram(found)) IF n > 1])
    FROM key_values
    UNION ALL SELECT 'fct_order_items', 'nation_key', 'not_null', 'error', count(*)
    FROM fct_order_items WHERE nation_key IS NULL
    UNION ALL SELECT 'dim_customers', 'region', 'accepted_values', 'warn', count(*)
    FROM unlisted_codes WHERE table_name = 'dim_customers'
    UNION ALL SELECT 'fct_orders', 'customer_key', 'relationships', 'error', sum(n_records)::BIGINT
    FROM orphaned_keys WHERE table_name = 'fct_orders'
    UNION ALL
    SELECT 'fct_order_items', 'net_item_sales_amount', 'aggregates_equal', 'error', count(*)
    FROM unreconciled_orders
)
SELECT * REPLACE (ifnull(failures, 0) AS failures), if(failures > 0, severity, 'pass') AS status
FROM counted
