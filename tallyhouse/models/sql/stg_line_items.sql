-- The raw columns under their staged names, with a hash of the key and decoded codes.
SELECT
    md5(coalesce(order_key::TEXT, '_null_') || '-' || coalesce(line_number::TEXT, '_null_'))
        AS order_item_key,
    order_key, part_key, supplier_key, line_number,
    quantity, extended_price, discount_percentage, tax_rate,
    coalesce(MAP {'R': 'returned', 'A': 'accepted'}[flag], 'unknown') AS return_flag,
    flag IS DISTINCT FROM 'A' AS is_return,
    MAP {'P': 'returned', 'F': 'billed', 'O': 'shipped'}[status] AS status_code,
    ship_date, commit_date, receipt_date, ship_instructions, ship_mode, comment
FROM raw_lineitem AS staged(
    order_key, part_key, supplier_key, line_number,
    quantity, extended_price, discount_percentage, tax_rate, flag, status,
    ship_date, commit_date, receipt_date, ship_instructions, ship_mode, comment
)
