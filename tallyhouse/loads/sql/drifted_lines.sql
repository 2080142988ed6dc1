-- The lines whose sorted lists of rows differ between the incremental table and a rebuild.
-- uses: stored_items_by_run, items_by_state
WITH sides AS (
    SELECT true AS is_stored, * EXCLUDE (run_no) FROM stored_items_by_run WHERE run_no = 3
    UNION ALL SELECT false, * FROM items_by_state WHERE state = 3
)
SELECT
    order_key,
    line_number,
    if(bool_and(is_stored), 'deleted', if(bool_or(is_stored), 'stale', 'missing')) AS drift,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS rebuilt_rows,
    sum(gross_item_sales_amount) FILTER (is_stored) AS stored_gross,
    sum(gross_item_sales_amount) FILTER (NOT is_stored) AS rebuilt_gross
FROM (SELECT *, (order_date, order_status_code, gross_item_sales_amount) AS audited FROM sides)
GROUP BY order_key, line_number
HAVING list_sort(list(audited) FILTER (is_stored))
    IS DISTINCT FROM list_sort(list(audited) FILTER (NOT is_stored))
