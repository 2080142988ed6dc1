-- Offers with their product and supplier.
-- uses: stg_part_suppliers, stg_parts, stg_suppliers
SELECT
    part_supplier_key, part_key, name AS part_name, manufacturer, brand, type AS part_type,
    size AS part_size, container, retail_price, supplier_key, supplier_name, supplier_address,
    phone_number, account_balance, nation_key, available_quantity, cost
FROM stg_part_suppliers JOIN stg_parts USING (part_key) JOIN stg_suppliers USING (supplier_key)
