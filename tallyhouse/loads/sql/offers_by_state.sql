-- The offers that each state of the sources gives, and whether it is the first to have the pair.
-- uses: partsupp_by_state
SELECT
    state,
    state = min(state) OVER (PARTITION BY ps_partkey, ps_suppkey) AS is_first,
    md5(ps_partkey || '-' || ps_suppkey) AS part_supplier_key,
    ps_partkey AS part_key,
    ps_suppkey AS supplier_key,
    s_nationkey AS nation_key,
    ps_availqty AS available_quantity,
    ps_supplycost AS cost,
    (ps_availqty * ps_supplycost)::DECIMAL(38, 2) AS total_inventory_value,
    p_retailprice - ps_supplycost AS supply_margin
FROM partsupp_by_state
JOIN raw_part ON p_partkey = ps_partkey
JOIN raw_supplier ON s_suppkey = ps_suppkey
