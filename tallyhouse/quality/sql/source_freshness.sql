-- The age and grade of each source at three times.
WITH newest(table_name, loaded_at, error_days) AS (
    SELECT 'raw_customer', NULL, 360
    UNION ALL SELECT 'raw_region', max(loaded_at), 360 FROM raw_region
    UNION ALL SELECT 'raw_nation', max(loaded_at), 360 FROM raw_nation
    UNION ALL SELECT 'raw_supplier', max(loaded_at), 360 FROM raw_supplier
    UNION ALL SELECT 'raw_part', max(loaded_at), 360 FROM raw_part
    UNION ALL SELECT 'raw_partsupp', max(loaded_at), 360 FROM raw_partsupp
    UNION ALL SELECT 'raw_orders', max(loaded_at), 60 FROM raw_orders
    UNION ALL SELECT 'raw_lineitem', max(loaded_at), 60 FROM raw_lineitem
)
SELECT
    as_of,
    table_name,
    if(table_name = 'raw_customer', as_of, loaded_at) AS max_loaded_at,
    date_sub('second', max_loaded_at, as_of) AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > error_days * 86400 THEN 'error'
        WHEN age_seconds > 180 * 86400 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT *, unnest(['2025-11-21', '2026-02-01', '2026-09-01'])::TIMESTAMP AS as_of FROM newest
)
