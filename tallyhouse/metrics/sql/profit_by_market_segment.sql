-- Both facts by month and market segment, side by side.
-- uses: fct_orders, fct_order_items, dim_customers
WITH of_orders AS (
    SELECT
        {'month': date_trunc('month', order_date)::DATE, 'segment': market_segment} AS slice,
        sum(gross_item_sales_amount) AS total_revenue,
        count(DISTINCT customer_key) AS total_customers
    FROM fct_orders LEFT JOIN dim_customers USING (customer_key)
    GROUP BY ALL
),
of_items AS (
    SELECT
        {'month': date_trunc('month', order_date)::DATE, 'segment': market_segment} AS slice,
        sum(quantity)::BIGINT AS total_items_sold,
        sum(supplier_cost) AS total_expense
    FROM fct_order_items LEFT JOIN dim_customers USING (customer_key)
    GROUP BY ALL
)
SELECT
    slice['month'] AS order_month,
    slice['segment'] AS customer_market_segment,
    total_revenue, total_customers, total_items_sold, total_expense,
    total_revenue - total_expense AS total_profit
FROM of_orders FULL JOIN of_items USING (slice)
