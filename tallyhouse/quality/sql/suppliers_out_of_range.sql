-- Suppliers with too many orders.
-- uses: fct_agg_supplier_orders
SELECT supplier_key, supplier_name, nation, region, total_orders
FROM fct_agg_supplier_orders
WHERE total_orders NOT BETWEEN 0 AND 650
