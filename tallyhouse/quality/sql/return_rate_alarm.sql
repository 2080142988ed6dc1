-- The newest month, if most of its items are returns.
-- uses: fct_agg_returned_orders_by_month
FROM fct_agg_returned_orders_by_month
QUALIFY order_month = max(order_month) OVER () AND return_rate > 0.5
