-- The incremental table of priced lines after each of the four runs.
-- uses: items_by_state
WITH after_0 AS (FROM items_by_state WHERE state = 0),
taken_1 AS (
    FROM items_by_state
    WHERE state = 1 AND order_date >= (SELECT ifnull(max(order_date), '1900-01-01') FROM after_0)
),
after_1 AS (FROM after_0 ANTI JOIN taken_1 USING (order_item_key) UNION ALL FROM taken_1),
taken_2 AS (
    FROM items_by_state
    WHERE state = 2 AND order_date >= (SELECT ifnull(max(order_date), '1900-01-01') FROM after_1)
),
after_2 AS (FROM after_1 ANTI JOIN taken_2 USING (order_item_key) UNION ALL FROM taken_2),
taken_3 AS (
    FROM items_by_state
    WHERE state = 3 AND order_date >= (SELECT ifnull(max(order_date), '1900-01-01') FROM after_2)
),
after_3 AS (FROM after_2 ANTI JOIN taken_3 USING (order_item_key) UNION ALL FROM taken_3)
SELECT 0 AS run_no, * FROM after_0
UNION ALL SELECT 1, * FROM after_1
UNION ALL SELECT 2, * FROM after_2
UNION ALL SELECT 3, * FROM after_3
