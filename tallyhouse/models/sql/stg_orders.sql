-- The raw columns under their staged names, with labels for status and priority.
SELECT
    order_key, customer_key, status_code,
    coalesce(MAP {'O': 'open', 'F': 'fulfilled'}[status_code], 'unknown') AS status_label,
    total_price, order_date, order_time, priority_code,
    MAP {'1-URGENT': 'P0', '2-HIGH': 'P1', '3-MEDIUM': 'P2', '5-LOW': 'P4'}[priority_code]
        AS priority_label,
    priority_code IN ('1-URGENT', '2-HIGH') AS is_high_priority,
    clerk_name, ship_priority, comment
FROM raw_orders AS staged(
    order_key, customer_key, status_code, total_price, order_date, order_time, priority_code,
    clerk_name, ship_priority, comment
)
