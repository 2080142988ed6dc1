-- Returned items and their share by order month.
-- uses: fct_order_items
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (is_return) AS returned_orders,
    avg(is_return::INT) AS return_rate,
    count(*) AS row_count
FROM fct_order_items
GROUP BY ALL
