-- The offenders of two source checks in each state.
-- uses: orders_by_state, lines_by_state
WITH found(state, test_name, model_name, fields) AS (
    SELECT
        state, 'total_price_non_negative', 'raw_orders',
        json_object('o_orderkey', o_orderkey, 'o_totalprice', o_totalprice::TEXT)
    FROM orders_by_state
    WHERE o_totalprice < 0
    UNION ALL
    SELECT
        state, 'line_order_exists', 'raw_lineitem',
        json_object('l_orderkey', l_orderkey, 'l_linenumber', l_linenumber)
    FROM lines_by_state AS line
    ANTI JOIN orders_by_state AS head ON head.state = line.state AND o_orderkey = l_orderkey
    WHERE l_orderkey IS NOT NULL
)
SELECT md5(concat_ws('-', test_name, test_failures_json, _timestamp)) AS sk_id, *
FROM (
    SELECT
        test_name, model_name, fields::TEXT AS test_failures_json,
        TIMESTAMP '2025-11-20 12:00' + to_weeks(state) AS _timestamp
    FROM found
)
