-- Rows and gross sales of the 24 models.
-- uses: fct_orders, dim_parts, calendar_days, fct_agg_customer_orders, fct_agg_supplier_orders
-- uses: fct_agg_monthly_gross_revenue, fct_agg_returned_orders_by_month
SELECT 'stg_regions' AS model, count(*) AS row_count, NULL AS gross_total FROM raw_region
UNION ALL SELECT 'stg_nations', count(*), NULL FROM raw_nation
UNION ALL SELECT 'stg_customers', count(*), NULL FROM raw_customer
UNION ALL SELECT 'stg_suppliers', count(*), NULL FROM raw_supplier
UNION ALL SELECT 'stg_parts', count(*), NULL FROM raw_part
UNION ALL SELECT 'stg_part_suppliers', count(*), NULL FROM raw_partsupp
UNION ALL SELECT 'stg_orders', count(*), NULL FROM raw_orders
UNION ALL SELECT 'stg_line_items', count(*), NULL FROM raw_lineitem
UNION ALL SELECT 'int_order_items', count(*), sum(gross_item_sales_amount) FROM int_order_items
UNION ALL SELECT 'int_customer_flags', count(*), NULL FROM int_customer_flags
UNION ALL SELECT 'int_customer_tier', count(*), NULL FROM int_customer_tier
UNION ALL SELECT 'int_part_suppliers_v1', count(*), NULL FROM int_part_suppliers_v1
UNION ALL SELECT 'int_part_suppliers_v2', count(*), NULL FROM int_part_suppliers_v2
UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
UNION ALL SELECT 'dim_suppliers', count(*), NULL FROM dim_suppliers
UNION ALL SELECT 'dim_parts', count(*), NULL FROM dim_parts
UNION ALL SELECT 'fct_order_items', count(*), sum(gross_item_sales_amount) FROM fct_order_items
UNION ALL SELECT 'fct_orders', count(*), sum(gross_item_sales_amount) FROM fct_orders
UNION ALL SELECT 'time_spine_hourly', count(*) * 24, NULL FROM calendar_days
UNION ALL SELECT 'time_spine_daily', count(*), NULL FROM calendar_days
UNION ALL SELECT 'fct_agg_monthly_gross_revenue', count(*), sum(gross_revenue)
    FROM fct_agg_monthly_gross_revenue
UNION ALL SELECT 'fct_agg_returned_orders_by_month', count(*), NULL
    FROM fct_agg_returned_orders_by_month
UNION ALL SELECT 'fct_agg_customer_orders', count(*), sum(total_gross_sales)
    FROM fct_agg_customer_orders
UNION ALL SELECT 'fct_agg_supplier_orders', count(*), sum(total_gross_sales)
    FROM fct_agg_supplier_orders
