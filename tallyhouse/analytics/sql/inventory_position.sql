-- Offers by product.
-- uses: int_part_suppliers_v2
SELECT
    part_key,
    count(DISTINCT supplier_key) AS supplier_count,
    count(DISTINCT supplier_key) FILTER (is_stocked) AS stocked_suppliers,
    sum(available_quantity)::BIGINT AS available_quantity,
    sum(total_inventory_value) AS total_inventory_value,
    first(supplier_key ORDER BY cost, supplier_key) FILTER (is_stocked AND cost IS NOT NULL)
        AS best_supplier_key,
    min(cost) FILTER (is_stocked) AS best_cost
FROM (SELECT *, available_quantity > 0 AS is_stocked FROM int_part_suppliers_v2)
GROUP BY part_key
