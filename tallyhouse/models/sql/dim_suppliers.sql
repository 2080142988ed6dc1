-- Suppliers of a known region.
-- uses: stg_suppliers, geography
SELECT supplier_key, supplier_name, supplier_address, nation, region, phone_number, account_balance
FROM stg_suppliers JOIN geography USING (nation_key)
