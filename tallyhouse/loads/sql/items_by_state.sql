-- The priced lines that each state of the sources gives.
-- uses: orders_by_state, lines_by_state
SELECT
    state,
    md5(l_orderkey || '-' || coalesce(l_linenumber::TEXT, '_null_')) AS order_item_key,
    l_orderkey AS order_key,
    l_linenumber AS line_number,
    o_custkey AS customer_key,
    o_orderdate AS order_date,
    o_orderstatus AS order_status_code,
    l_returnflag IS DISTINCT FROM 'A' AS is_return,
    l_extendedprice AS gross_item_sales_amount,
    (taxable + round(taxable * l_tax, 3))::DECIMAL(16, 3) AS net_item_sales_amount,
    l_partkey AS part_key,
    l_suppkey AS supplier_key
FROM (
    SELECT
        *,
        l_orderkey AS o_orderkey,
        l_extendedprice - round(l_extendedprice::DECIMAL(20, 2) * l_discount, 3) AS taxable
    FROM lines_by_state
)
JOIN orders_by_state USING (state, o_orderkey)
