-- The raw orders with the last change of each key applied.
SELECT
    o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
    o_totalprice AS total_price, o_orderdate AS order_date, loaded_at
FROM (
    FROM raw_orders ANTI JOIN orders_changes USING (o_orderkey)
    UNION ALL BY NAME
    FROM orders_changes
    QUALIFY op <> 'D'
        AND row_number() OVER (PARTITION BY o_orderkey ORDER BY load_no DESC, change_id DESC) = 1
)
