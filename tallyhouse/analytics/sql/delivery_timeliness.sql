-- Delivered items by supplier and ship mode, with the percentile taken from the sorted list.
-- uses: fct_order_items
SELECT
    supplier_key,
    ship_mode,
    count(*) AS delivered_items,
    count(*) FILTER (receipt_date > commit_date) AS late_items,
    late_items / delivered_items AS late_rate,
    avg(receipt_date - ship_date) AS avg_transit_days,
    list_sort(list(receipt_date - ship_date))[(9 * count(*) + 9) // 10]::INT AS p90_transit_days
FROM fct_order_items
WHERE commit_date IS NOT NULL AND receipt_date >= ship_date
GROUP BY supplier_key, ship_mode
