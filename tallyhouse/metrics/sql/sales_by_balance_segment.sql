-- Item metrics by both balance segments, which are null without a dimension row.
-- uses: fct_order_items, dim_customers, dim_suppliers
WITH buyers AS (SELECT customer_key, account_balance AS owed, true AS has_buyer FROM dim_customers),
sellers AS (SELECT supplier_key, account_balance AS due, true AS has_seller FROM dim_suppliers)
SELECT
    CASE WHEN has_buyer THEN
        if(owed < 0, 'Bad Debt', if(owed < 2500, 'Low', if(owed < 7500, 'Medium', 'High')))
    END AS customer_balance_segment,
    CASE WHEN has_seller THEN
        if(due < 0, 'Negative Balance', if(due < 5000, 'Low', if(due < 15000, 'Medium', 'High')))
    END AS supplier_account_balance,
    sum(gross_item_sales_amount) AS total_gross_sales,
    sum(supplier_cost) AS total_expense,
    sum(quantity)::BIGINT AS total_items_sold
FROM fct_order_items LEFT JOIN buyers USING (customer_key) LEFT JOIN sellers USING (supplier_key)
GROUP BY ALL
