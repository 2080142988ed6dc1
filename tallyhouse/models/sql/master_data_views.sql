-- Every row of the five master data tables.
SELECT *
FROM (
    SELECT 'stg_customers', c_custkey, c_name, c_nationkey, c_acctbal, c_comment FROM raw_customer
    UNION ALL
    SELECT 'stg_suppliers', s_suppkey, s_name, s_nationkey, s_acctbal, s_comment FROM raw_supplier
    UNION ALL
    SELECT 'stg_parts', p_partkey, p_name, NULL, p_retailprice, p_comment FROM raw_part
    UNION ALL
    SELECT 'stg_nations', n_nationkey, n_name, n_regionkey, NULL, n_comment FROM raw_nation
    UNION ALL
    SELECT 'stg_regions', r_regionkey, r_name, NULL, NULL, r_comment FROM raw_region
) AS entries(view_name, entity_key, name, parent_key, amount, comment)
