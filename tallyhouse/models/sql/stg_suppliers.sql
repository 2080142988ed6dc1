-- The raw columns in their order, under their staged names.
SELECT * EXCLUDE (loaded_at)
FROM raw_supplier AS staged(
    supplier_key, supplier_name, supplier_address, nation_key, phone_number, account_balance,
    comment
)
