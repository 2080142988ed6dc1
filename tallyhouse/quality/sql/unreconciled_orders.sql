-- The orders whose net differs between the facts, or that only one fact has.
-- uses: fct_order_items, fct_orders
WITH items AS (SELECT order_key, sum(net_item_sales_amount) AS net FROM fct_order_items GROUP BY 1),
heads AS (SELECT order_key, sum(net_item_sales_amount) AS net FROM fct_orders GROUP BY 1)
SELECT
    order_key,
    items.net AS items_net,
    heads.net AS orders_net,
    if(items.order_key = heads.order_key, 'different', 'one_sided') AS problem
FROM items FULL JOIN heads USING (order_key)
WHERE problem = 'one_sided' OR items.net IS DISTINCT FROM heads.net
