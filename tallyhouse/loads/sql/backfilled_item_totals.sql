-- The extract's priced lines with three months replaced from the last state, by month.
-- uses: items_by_state
WITH marked AS (
    SELECT *, (order_date BETWEEN '2025-09-01' AND '2025-11-30') IS TRUE AS in_range
    FROM items_by_state
),
fresh AS (FROM marked WHERE state = 3 AND in_range)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS item_count,
    count(DISTINCT order_key) AS total_orders,
    sum(gross_item_sales_amount) AS gross_revenue
FROM (
    FROM marked ANTI JOIN fresh USING (order_item_key) WHERE state = 0 AND NOT in_range
    UNION ALL FROM fresh
)
GROUP BY ALL
