-- All products.
-- uses: stg_parts
SELECT part_key, manufacturer, name, brand, type, size, container, retail_price FROM stg_parts
