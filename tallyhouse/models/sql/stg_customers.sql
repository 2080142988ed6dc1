-- The raw columns in their order, under their staged names.
SELECT *
FROM raw_customer AS staged(
    customer_key, name, address, nation_key, phone_number, account_balance, market_segment, comment
)
