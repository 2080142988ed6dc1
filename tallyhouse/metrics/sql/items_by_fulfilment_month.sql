-- Item metrics by the month of each of three dates.
-- uses: fct_order_items
SELECT
    date_role,
    date_trunc('month', day)::DATE AS month_start,
    sum(quantity)::BIGINT AS total_items_sold,
    sum(gross_item_sales_amount) AS total_gross_sales,
    avg(gross_item_sales_amount) AS average_gross_sales,
    total_items_sold / nullif(total_gross_sales::DOUBLE, 0) AS average_items_per_sale
FROM fct_order_items
UNPIVOT INCLUDE NULLS (day FOR date_role IN (ship_date, commit_date, receipt_date))
GROUP BY date_role, month_start
