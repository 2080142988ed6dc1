-- Rows and nulls of every raw column.
WITH counts AS (
    SELECT 'raw_region' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_region
    UNION ALL BY NAME
    SELECT 'raw_nation' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_nation
    UNION ALL BY NAME
    SELECT 'raw_customer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_customer
    UNION ALL BY NAME
    SELECT 'raw_supplier' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_supplier
    UNION ALL BY NAME
    SELECT 'raw_part' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_part
    UNION ALL BY NAME
    SELECT 'raw_partsupp' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_partsupp
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_lineitem' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_lineitem
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
