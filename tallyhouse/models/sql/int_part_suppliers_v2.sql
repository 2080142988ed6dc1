-- The first version without the container, plus three derived columns.
-- uses: int_part_suppliers_v1
SELECT
    * EXCLUDE (container),
    (cost * available_quantity)::DECIMAL(38, 2) AS total_inventory_value,
    retail_price - cost AS supply_margin,
    -- The stock classes and the quantities at which they end.
    CASE
        WHEN available_quantity = 0 THEN 'Out of Stock'
        WHEN available_quantity < 100 THEN 'Low Stock'
        WHEN available_quantity < 500 THEN 'Normal Stock'
        ELSE 'High Stock'
    END AS stock_status
FROM int_part_suppliers_v1
