-- Three pages of the fully sorted item fact.
-- uses: fct_order_items
WITH numbered AS (
    SELECT
        row_number() OVER (
            ORDER BY
                order_item_key, order_key, order_date, part_key, supplier_key,
                gross_item_sales_amount
        ) AS position,
        order_item_key, order_key, order_date, part_key, supplier_key, gross_item_sales_amount
    FROM fct_order_items
)
FROM (VALUES (0), (10), (1000)) AS wanted(page_offset)
JOIN numbered ON position - page_offset BETWEEN 1 AND 10
