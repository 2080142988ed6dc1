-- Each offer is walked through the four states to find its versions, and each item looks up its own.
-- uses: partsupp_by_state, orders_by_state, lines_by_state
WITH RECURSIVE seen AS (
    SELECT
        state,
        [ps_partkey, ps_suppkey] AS pair,
        if(count(*) = 1, max(loaded_at), NULL) AS updated_at,
        max(ps_supplycost) AS cost
    FROM partsupp_by_state
    WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
    GROUP BY ALL
),
walk(offer, state, move, open_updated_at, moved_at, unit_cost) AS (
    SELECT DISTINCT pair, -1, NULL::TEXT, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::DECIMAL(12, 2)
    FROM seen
    UNION ALL
    SELECT
        offer,
        walk.state + 1,
        CASE
            WHEN updated_at > ifnull(open_updated_at, '-infinity') THEN 'opens'
            WHEN pair IS NULL AND open_updated_at IS NOT NULL THEN 'closes'
        END AS next_move,
        if(next_move IS NULL, open_updated_at, updated_at),
        greatest(
            moved_at,
            CASE next_move
                WHEN 'opens' THEN updated_at
                WHEN 'closes' THEN TIMESTAMP '2025-11-20 12:00' + to_weeks(walk.state + 1)
            END
        ),
        cost
    FROM walk LEFT JOIN seen ON pair = offer AND seen.state = walk.state + 1
    WHERE walk.state < 3
),
versions AS (
    SELECT
        offer,
        unit_cost,
        if(row_number() OVER moves = 1, '-infinity', moved_at) AS valid_from,
        lead(moved_at, 1, 'infinity') OVER moves AS valid_to
    FROM walk
    WHERE move IS NOT NULL
    WINDOW moves AS (PARTITION BY offer ORDER BY state)
    QUALIFY move = 'opens'
),
items AS (
    SELECT
        l_suppkey,
        l_extendedprice AS sales,
        unit_cost * l_quantity AS cost,
        sales IS NOT NULL AND cost IS NOT NULL AS is_costed
    FROM (FROM lines_by_state WHERE state = 3)
    JOIN (FROM orders_by_state WHERE state = 3) ON l_orderkey = o_orderkey
    LEFT JOIN versions
        ON offer = [l_partkey, l_suppkey] AND valid_from <= o_ordertime AND o_ordertime < valid_to
)
SELECT
    l_suppkey AS supplier_key,
    count(*) AS item_count,
    count(*) FILTER (is_costed) AS costed_items,
    sum(sales) FILTER (is_costed) AS total_gross_sales,
    sum(cost) FILTER (is_costed) AS total_supplier_cost,
    total_gross_sales - total_supplier_cost AS gross_margin
FROM items
GROUP BY l_suppkey
