-- The foreign keys of the nine relationships that have no parent.
-- uses: fct_orders, dim_customers
SELECT table_name, column_name, missing_key, count(*) AS n_records
FROM (
    SELECT 'raw_nation', 'n_regionkey', n_regionkey
    FROM raw_nation ANTI JOIN raw_region ON r_regionkey = n_regionkey
    UNION ALL SELECT 'raw_supplier', 's_nationkey', s_nationkey
    FROM raw_supplier ANTI JOIN raw_nation ON n_nationkey = s_nationkey
    UNION ALL SELECT 'raw_partsupp', 'ps_partkey', ps_partkey
    FROM raw_partsupp ANTI JOIN raw_part ON p_partkey = ps_partkey
    UNION ALL SELECT 'raw_partsupp', 'ps_suppkey', ps_suppkey
    FROM raw_partsupp ANTI JOIN raw_supplier ON s_suppkey = ps_suppkey
    UNION ALL SELECT 'raw_orders', 'o_custkey', o_custkey
    FROM raw_orders ANTI JOIN raw_customer ON c_custkey = o_custkey
    UNION ALL SELECT 'raw_lineitem', 'l_orderkey', l_orderkey
    FROM raw_lineitem ANTI JOIN raw_orders ON o_orderkey = l_orderkey
    UNION ALL SELECT 'raw_lineitem', 'l_partkey', l_partkey
    FROM raw_lineitem ANTI JOIN raw_part ON p_partkey = l_partkey
    UNION ALL SELECT 'raw_lineitem', 'l_suppkey', l_suppkey
    FROM raw_lineitem ANTI JOIN raw_supplier ON s_suppkey = l_suppkey
    UNION ALL SELECT 'fct_orders', 'customer_key', customer_key
    FROM fct_orders ANTI JOIN dim_customers USING (customer_key)
) AS found(table_name, column_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
