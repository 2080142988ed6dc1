-- Priced lines. DuckDB divides decimals as floats, so the unit price is found in thousandths.
-- uses: stg_orders, stg_line_items
SELECT
    order_item_key, order_key, customer_key, part_key, supplier_key, order_date,
    head.status_code AS order_status_code, is_return, line_number,
    line.status_code AS order_item_status_code,
    ship_date, commit_date, receipt_date, ship_mode, extended_price, quantity,
    CAST(
        sign(price) * sign(quantity) * 0.001
        * ((abs(price * 2000)::BIGINT + abs(quantity)) // nullif(2 * abs(quantity), 0))
        AS DECIMAL(16, 3)
    ) AS base_price,
    discount_percentage,
    CAST(base_price - base_price * rate AS DECIMAL(16, 3)) AS discounted_price,
    extended_price AS gross_item_sales_amount,
    CAST(price - price * rate AS DECIMAL(16, 3)) AS discounted_item_sales_amount,
    CAST(-price * rate AS DECIMAL(16, 3)) AS item_discount_amount,
    tax_rate,
    CAST((price + item_discount_amount) * tax_rate AS DECIMAL(16, 3)) AS item_tax_amount,
    CAST(price + item_discount_amount + item_tax_amount AS DECIMAL(16, 3)) AS net_item_sales_amount
FROM (
    SELECT *, extended_price::DECIMAL(20, 2) AS price, discount_percentage::DECIMAL(20, 2) AS rate
    FROM stg_line_items
) AS line
JOIN stg_orders AS head USING (order_key)
