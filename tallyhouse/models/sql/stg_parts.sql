-- The raw columns in their order, under their staged names.
SELECT * EXCLUDE (loaded_at)
FROM raw_part AS staged(
    part_key, name, manufacturer, brand, type, size, container, retail_price, comment
)
