SELECT 'ship_not_after_receipt' AS check_name, 'error' AS severity,
    l_orderkey AS order_key, l_linenumber AS line_number
FROM raw_lineitem
WHERE l_shipdate > l_receiptdate
UNION ALL
SELECT 'time_on_order_date', 'warn', o_orderkey, NULL
FROM raw_orders
WHERE o_ordertime::DATE <> o_orderdate
UNION ALL
SELECT 'shipped_before_order', 'error', l_orderkey, l_linenumber
FROM raw_lineitem
WHERE l_shipdate < (SELECT min(o_orderdate) FROM raw_orders WHERE o_orderkey = l_orderkey)
UNION ALL
SELECT 'fulfilled_with_open_lines', 'error', o_orderkey, NULL
FROM raw_orders
WHERE o_orderstatus = 'F'
    AND EXISTS (FROM raw_lineitem WHERE l_orderkey = o_orderkey AND l_linestatus = 'O')
