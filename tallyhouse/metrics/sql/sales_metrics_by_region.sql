-- Revenue of the orders and expense of the items by day and the customer's geography.
-- uses: fct_orders, fct_order_items, dim_customers
SELECT
    order_date, region, nation,
    sum(revenue) AS total_revenue,
    sum(expense) AS total_expense,
    sum(revenue) - sum(expense) AS total_profit
FROM (
    SELECT order_date, customer_key, gross_item_sales_amount AS revenue FROM fct_orders
    UNION ALL BY NAME
    SELECT order_date, customer_key, supplier_cost AS expense FROM fct_order_items
)
LEFT JOIN dim_customers USING (customer_key)
GROUP BY ALL
