-- uses: fct_orders, fct_order_items, fct_agg_monthly_gross_revenue, fct_agg_customer_orders
-- uses: fct_agg_returned_orders_by_month, fct_agg_supplier_orders
WITH marts(name, key, value) AS (
    SELECT 'revenue', order_month::TEXT, sum(gross_revenue)
    FROM fct_agg_monthly_gross_revenue GROUP BY 2
    UNION ALL
    SELECT 'returns', order_month::TEXT, sum(returned_orders)::BIGINT
    FROM fct_agg_returned_orders_by_month GROUP BY 2
    UNION ALL
    SELECT 'customer_orders', customer_key::TEXT, sum(total_orders)::BIGINT
    FROM fct_agg_customer_orders GROUP BY 2
    UNION ALL
    SELECT 'supplier_cost', supplier_key::TEXT, sum(total_supplier_cost)
    FROM fct_agg_supplier_orders GROUP BY 2
),
facts(name, key, value) AS (
    SELECT 'revenue', strftime(order_date, '%Y-%m-01'), sum(gross_item_sales_amount)
    FROM fct_orders GROUP BY 2
    UNION ALL
    SELECT 'returns', strftime(order_date, '%Y-%m-01'), sum(return_count)::BIGINT
    FROM fct_orders GROUP BY 2
    UNION ALL
    SELECT 'customer_orders', customer_key::TEXT, count(DISTINCT order_key)
    FROM fct_orders GROUP BY 2
    UNION ALL
    SELECT 'supplier_cost', supplier_key::TEXT, sum(supplier_cost * quantity)
    FROM fct_order_items GROUP BY 2
)
SELECT
    coalesce(marts.name, facts.name) AS reconciliation,
    coalesce(marts.key, facts.key) AS group_key,
    marts.value::DECIMAL(38, 2) AS mart_value,
    facts.value::DECIMAL(38, 2) AS fact_value,
    CASE
        WHEN marts.name IS NULL OR facts.name IS NULL THEN 'one_sided'
        WHEN marts.value IS DISTINCT FROM facts.value THEN 'different'
        ELSE 'equal'
    END AS status
FROM marts FULL JOIN facts ON marts.name = facts.name AND marts.key IS NOT DISTINCT FROM facts.key
