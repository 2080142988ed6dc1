-- The lines that lack a parent, with the first that they lack.
SELECT
    l_orderkey AS order_key,
    l_linenumber AS line_number,
    l_partkey AS part_key,
    l_suppkey AS supplier_key,
    l_extendedprice AS extended_price,
    CASE
        WHEN NOT EXISTS (FROM raw_orders WHERE o_orderkey = l_orderkey) THEN 'no_order'
        WHEN NOT EXISTS (FROM raw_part WHERE p_partkey = l_partkey) THEN 'no_product'
        WHEN NOT EXISTS (FROM raw_supplier WHERE s_suppkey = l_suppkey) THEN 'no_supplier'
        WHEN NOT EXISTS (FROM raw_partsupp WHERE ps_partkey = l_partkey AND ps_suppkey = l_suppkey)
            THEN 'no_offer'
    END AS reason
FROM raw_lineitem
WHERE reason IS NOT NULL
