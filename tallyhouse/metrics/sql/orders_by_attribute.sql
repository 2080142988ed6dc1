-- The order metrics by each of six attributes.
-- uses: fct_orders
SELECT
    dimension,
    dimension_value,
    sum(gross_item_sales_amount) AS total_revenue,
    count(DISTINCT customer_key) AS total_customers,
    total_revenue::DOUBLE / nullif(total_customers, 0) AS average_revenue_per_customer
FROM (SELECT * REPLACE (is_high_priority::TEXT AS is_high_priority) FROM fct_orders)
UNPIVOT INCLUDE NULLS (
    dimension_value FOR dimension IN (
        status_code AS order_status_code,
        status_label AS order_status_label,
        priority_code AS order_priority_code,
        priority_label AS order_priority_label,
        is_high_priority,
        clerk_name AS clerk_on_order
    )
)
GROUP BY dimension, dimension_value
