-- Customers of a known region, with their value if they have orders.
-- uses: stg_customers, geography, int_customer_flags, int_customer_tier
SELECT
    customer_key, name, address, nation, region, phone_number, account_balance, market_segment,
    int_customer_flags.lifetime_value, tier_name, is_high_value, is_mid_value, is_low_value
FROM stg_customers
JOIN geography USING (nation_key)
LEFT JOIN int_customer_flags USING (customer_key)
LEFT JOIN int_customer_tier USING (customer_key)
