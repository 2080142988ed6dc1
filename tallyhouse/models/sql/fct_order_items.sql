-- Priced lines, once for each row of their offer.
-- uses: int_order_items, int_part_suppliers_v2
SELECT
    order_item_key, order_key, order_date, customer_key, part_key, supplier_key,
    order_item_status_code, is_return, line_number, ship_date, commit_date, receipt_date, ship_mode,
    cost AS supplier_cost, base_price, discount_percentage, discounted_price, tax_rate, nation_key,
    1 AS order_item_count, quantity, gross_item_sales_amount, item_discount_amount, item_tax_amount,
    net_item_sales_amount, discounted_item_sales_amount
FROM int_order_items JOIN int_part_suppliers_v2 USING (part_key, supplier_key)
