-- For each limited text column, its declared length and the rows that exceed it.
-- uses: dim_customers, dim_suppliers, fct_orders, fct_order_items
WITH declared(model, limits) AS (
    VALUES
        ('dim_customers', MAP {
            'name': 25, 'address': 40, 'nation': 25, 'region': 25, 'phone_number': 15,
            'market_segment': 10, 'is_high_value': 1, 'is_mid_value': 1, 'is_low_value': 1
        }),
        ('dim_suppliers', MAP {
            'supplier_name': 25, 'supplier_address': 40, 'nation': 25, 'region': 25,
            'phone_number': 15
        }),
        ('fct_orders', MAP {
            'status_code': 1, 'status_label': 9, 'priority_code': 15, 'clerk_name': 15
        }),
        ('fct_order_items', MAP {'order_item_key': 32, 'ship_mode': 10}),
        ('int_part_suppliers_v1', MAP {
            'part_supplier_key': 32, 'part_name': 55, 'manufacturer': 25, 'brand': 10,
            'part_type': 25, 'container': 10, 'supplier_name': 25, 'supplier_address': 40,
            'phone_number': 15
        }),
        ('int_part_suppliers_v2', MAP {
            'part_supplier_key': 32, 'part_name': 55, 'manufacturer': 25, 'brand': 10,
            'part_type': 25, 'supplier_name': 25, 'supplier_address': 40, 'phone_number': 15,
            'stock_status': 12
        })
),
all_rows AS (
    SELECT 'dim_customers' AS model, COLUMNS(*)::TEXT FROM dim_customers
    UNION ALL BY NAME SELECT 'dim_suppliers' AS model, COLUMNS(*)::TEXT FROM dim_suppliers
    UNION ALL BY NAME SELECT 'fct_orders' AS model, COLUMNS(*)::TEXT FROM fct_orders
    UNION ALL BY NAME SELECT 'fct_order_items' AS model, COLUMNS(*)::TEXT FROM fct_order_items
    UNION ALL BY NAME
    SELECT 'int_part_suppliers_v1' AS model, COLUMNS(*)::TEXT FROM int_part_suppliers_v1
    UNION ALL BY NAME
    SELECT 'int_part_suppliers_v2' AS model, COLUMNS(*)::TEXT FROM int_part_suppliers_v2
),
cells AS (UNPIVOT all_rows ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE text)
SELECT
    model, column_name, max_length,
    count(*) FILTER (length(text) > max_length) AS too_long,
    if(too_long = 0, 'pass', 'error') AS status
FROM (
    SELECT model, unnest(map_keys(limits)) AS column_name, unnest(map_values(limits)) AS max_length
    FROM declared
)
LEFT JOIN cells USING (model, column_name)
GROUP BY model, column_name, max_length
