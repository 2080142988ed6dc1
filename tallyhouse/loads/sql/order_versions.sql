-- The order history after four snapshots, found by walking each key through the states.
-- uses: orders_by_state
WITH RECURSIVE seen AS (
    SELECT state, o_orderkey, if(count(*) = 1, max(o_orderdate)::TIMESTAMP, NULL) AS updated_at
    FROM orders_by_state
    GROUP BY state, o_orderkey
),
walk(order_key, state, move, open_updated_at, moved_at) AS (
    SELECT DISTINCT o_orderkey, -1, NULL::TEXT, NULL::TIMESTAMP, NULL::TIMESTAMP FROM seen
    UNION ALL
    SELECT
        order_key,
        walk.state + 1,
        CASE
            WHEN updated_at > ifnull(open_updated_at, '-infinity') THEN 'opens'
            WHEN o_orderkey IS NULL AND open_updated_at IS NOT NULL THEN 'closes'
        END AS next_move,
        if(next_move IS NULL, open_updated_at, updated_at),
        greatest(
            moved_at,
            CASE next_move
                WHEN 'opens' THEN updated_at
                WHEN 'closes' THEN TIMESTAMP '2025-11-20 12:00' + to_weeks(walk.state + 1)
            END
        )
    FROM walk LEFT JOIN seen ON o_orderkey = order_key AND seen.state = walk.state + 1
    WHERE walk.state < 3
),
moves AS (
    SELECT *, lead(moved_at) OVER (PARTITION BY order_key ORDER BY state) AS valid_to
    FROM walk
    WHERE move IS NOT NULL
)
SELECT
    order_key,
    (row_number() OVER (PARTITION BY order_key ORDER BY moves.state))::INT AS version_no,
    o_custkey AS customer_key,
    o_orderstatus AS status_code,
    o_totalprice AS total_price,
    open_updated_at AS updated_at,
    moved_at AS valid_from,
    valid_to
FROM moves JOIN orders_by_state ON o_orderkey = order_key AND orders_by_state.state = moves.state
WHERE move = 'opens'
