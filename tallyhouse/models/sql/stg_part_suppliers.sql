-- The raw columns under their staged names, after a hash of the pair.
SELECT
    md5(coalesce(part_key::TEXT, '_null_') || '-' || coalesce(supplier_key::TEXT, '_null_'))
        AS part_supplier_key,
    * EXCLUDE (loaded_at)
FROM raw_partsupp AS staged(part_key, supplier_key, available_quantity, cost, comment)
