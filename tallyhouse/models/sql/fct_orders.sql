-- Order rows with the totals of all priced lines of their key.
-- uses: stg_orders, int_order_items
SELECT
    order_key, order_date, order_time, customer_key, status_code, status_label, priority_code,
    priority_label, is_high_priority, clerk_name, ship_priority, 1 AS order_count,
    totals.* EXCLUDE (order_key)
FROM stg_orders
JOIN (
    SELECT
        order_key,
        count(*) FILTER (is_return) AS return_count,
        sum(COLUMNS('^gross_item'))::DECIMAL(24, 2),
        sum(COLUMNS('^(item_discount|item_tax|net_item)'))::DECIMAL(28, 3)
    FROM int_order_items
    GROUP BY order_key
) AS totals USING (order_key)
