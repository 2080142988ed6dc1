-- The 14 checks on the aggregates.
-- uses: fct_agg_monthly_gross_revenue, fct_agg_customer_orders, suppliers_out_of_range
-- uses: return_rate_alarm
WITH tables(table_name, key_name, found, amount_name, negatives) AS (
    SELECT
        'fct_agg_monthly_gross_revenue', 'order_month', list(order_month::TEXT),
        'gross_revenue', count(*) FILTER (gross_revenue < 0)
    FROM fct_agg_monthly_gross_revenue
    UNION ALL
    SELECT
        'fct_agg_returned_orders_by_month', 'order_month', list(order_month::TEXT),
        'returned_orders', count(*) FILTER (returned_orders < 0)
    FROM fct_agg_returned_orders_by_month
    UNION ALL
    SELECT
        'fct_agg_customer_orders', 'customer_key', list(customer_key::TEXT),
        'total_orders', count(*) FILTER (total_orders < 0)
    FROM fct_agg_customer_orders
    UNION ALL
    SELECT
        'fct_agg_supplier_orders', 'supplier_key', list(supplier_key::TEXT),
        'total_orders', count(*) FILTER (total_orders < 0)
    FROM fct_agg_supplier_orders
),
counted(table_name, column_name, check_type, failures) AS (
    SELECT table_name, key_name, 'not_null', len(found) - list_count(found) FROM tables
    UNION ALL
    SELECT
        table_name, key_name, 'unique', len([n FOR n IN map_values(list_histogram(found)) IF n > 1])
    FROM tables
    UNION ALL SELECT table_name, amount_name, 'min_value', negatives FROM tables
    UNION ALL SELECT 'fct_agg_supplier_orders', 'total_orders', 'max_value', count(*)
    FROM suppliers_out_of_range
    UNION ALL SELECT 'fct_agg_returned_orders_by_month', 'return_rate', 'latest_period', count(*)
    FROM return_rate_alarm
)
SELECT
    table_name, column_name, check_type, 'error' AS severity, ifnull(failures, 0) AS failures,
    if(failures > 0, 'error', 'pass') AS status
FROM counted
