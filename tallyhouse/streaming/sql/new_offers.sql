-- The first listing of each pair that the raw offers lack.
WITH listings AS (
    FROM partsupp_changes ANTI JOIN raw_partsupp USING (ps_partkey, ps_suppkey)
    WHERE op <> 'D'
    QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY load_no, change_id) = 1
)
SELECT
    ps_partkey AS part_key,
    ps_suppkey AS supplier_key,
    load_no,
    s_nationkey AS nation_key,
    ps_availqty AS available_quantity,
    ps_supplycost AS cost,
    p_retailprice - ps_supplycost AS supply_margin
FROM listings JOIN raw_part ON p_partkey = ps_partkey JOIN raw_supplier ON s_suppkey = ps_suppkey
