-- The offers whose first terms are not those of the last state.
-- uses: offers_by_state
WITH terms AS (
    SELECT
        part_key,
        supplier_key,
        max(state) AS last_state,
        max(cost) FILTER (is_first) AS stored_cost,
        max(cost) FILTER (state = 3) AS current_cost,
        max(available_quantity) FILTER (is_first) AS stored_quantity,
        max(available_quantity) FILTER (state = 3) AS current_quantity
    FROM offers_by_state
    GROUP BY ALL
)
SELECT
    part_key,
    supplier_key,
    CASE
        WHEN last_state < 3 THEN 'withdrawn'
        WHEN stored_cost IS DISTINCT FROM current_cost THEN 'repriced'
        WHEN stored_quantity IS DISTINCT FROM current_quantity THEN 'stock_changed'
    END AS finding,
    stored_cost, current_cost, stored_quantity, current_quantity
FROM terms
WHERE finding IS NOT NULL
