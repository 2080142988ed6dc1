-- The offenders of five source checks as JSON.
WITH heads AS (
    SELECT
        *,
        json_object(
            'o_orderkey', o_orderkey, 'o_custkey', o_custkey, 'o_totalprice', o_totalprice::TEXT
        ) AS fields
    FROM raw_orders
),
found(test_name, model_name, fields) AS (
    SELECT
        'order_key_unique', 'raw_orders',
        json_object('o_orderkey', o_orderkey, 'n_records', count(*))
    FROM raw_orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
    UNION ALL
    SELECT 'order_key_not_null', 'raw_orders', fields FROM heads WHERE o_orderkey IS NULL
    UNION ALL
    SELECT 'total_price_non_negative', 'raw_orders', fields FROM heads WHERE o_totalprice < 0
    UNION ALL
    SELECT
        'line_order_exists', 'raw_lineitem',
        json_object('l_orderkey', l_orderkey, 'l_linenumber', l_linenumber)
    FROM raw_lineitem ANTI JOIN raw_orders ON o_orderkey = l_orderkey WHERE l_orderkey IS NOT NULL
    UNION ALL
    SELECT
        'supplier_balance_non_negative', 'raw_supplier',
        json_object('s_suppkey', s_suppkey, 's_acctbal', s_acctbal::TEXT)
    FROM raw_supplier WHERE s_acctbal < 0
)
SELECT
    test_name, model_name, fields::TEXT AS test_failures_json,
    TIMESTAMP '2025-11-20 12:00' AS _timestamp
FROM found
