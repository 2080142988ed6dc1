-- Gross of the items by order month.
-- uses: fct_order_items
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    sum(gross_item_sales_amount) AS gross_revenue
FROM fct_order_items
GROUP BY ALL
