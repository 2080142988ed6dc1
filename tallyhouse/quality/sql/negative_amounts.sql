-- Negative order totals and supplier balances.
SELECT
    'stg_orders' AS model, 'total_price' AS column_name, 'error' AS severity,
    o_orderkey AS row_key, o_totalprice AS amount
FROM raw_orders
WHERE o_totalprice < 0
UNION ALL
SELECT 'stg_suppliers', 'account_balance', 'warn', s_suppkey, s_acctbal
FROM raw_supplier
WHERE s_acctbal < 0
