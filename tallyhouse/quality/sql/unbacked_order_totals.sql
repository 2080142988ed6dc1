-- The order rows whose stated total is not the net of their lines, within a cent per line.
WITH lines AS (
    SELECT
        l_orderkey,
        l_extendedprice - round(l_extendedprice::DECIMAL(20, 2) * l_discount, 3) AS taxable,
        taxable + round(taxable * l_tax, 3) AS net
    FROM raw_lineitem
),
totals AS (
    SELECT l_orderkey, count(*) AS line_count, bool_or(net IS NULL) AS has_gap, sum(net) AS net
    FROM lines
    GROUP BY l_orderkey
)
SELECT
    o_orderkey AS order_key,
    o_orderdate AS order_date,
    o_totalprice AS total_price,
    net AS lines_net,
    CASE
        WHEN l_orderkey IS NULL THEN 'no_lines'
        WHEN has_gap OR o_totalprice IS NULL THEN 'incomplete'
        WHEN abs(o_totalprice - net) > line_count * 0.01 THEN 'different'
    END AS problem
FROM raw_orders LEFT JOIN totals ON l_orderkey = o_orderkey
WHERE problem IS NOT NULL
