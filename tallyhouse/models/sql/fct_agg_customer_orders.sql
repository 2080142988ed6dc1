-- Items joined to customers, by the customer's attributes.
-- uses: fct_order_items, dim_customers
SELECT
    customer_key, name AS customer_name, nation, region, market_segment,
    count(DISTINCT order_key) AS total_orders,
    count(*) AS total_order_items,
    sum(gross_item_sales_amount) AS total_gross_sales,
    sum(net_item_sales_amount) AS total_net_sales,
    count(*) FILTER (is_return) AS total_returns,
    avg(gross_item_sales_amount) AS avg_order_item_value
FROM fct_order_items JOIN dim_customers USING (customer_key)
GROUP BY ALL
