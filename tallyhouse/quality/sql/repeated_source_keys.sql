-- The keys that several rows of a raw table hold.
-- uses: stg_part_suppliers, stg_line_items
SELECT table_name, key_value, count(*) AS n_records
FROM (
    SELECT 'raw_region', r_regionkey::TEXT FROM raw_region
    UNION ALL SELECT 'raw_nation', n_nationkey::TEXT FROM raw_nation
    UNION ALL SELECT 'raw_customer', c_custkey::TEXT FROM raw_customer
    UNION ALL SELECT 'raw_supplier', s_suppkey::TEXT FROM raw_supplier
    UNION ALL SELECT 'raw_part', p_partkey::TEXT FROM raw_part
    UNION ALL SELECT 'raw_orders', o_orderkey::TEXT FROM raw_orders
    UNION ALL SELECT 'raw_partsupp', part_supplier_key FROM stg_part_suppliers
    UNION ALL SELECT 'raw_lineitem', order_item_key FROM stg_line_items
) AS found(table_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
