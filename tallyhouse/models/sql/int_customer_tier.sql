-- Lifetime value and tier of each customer that has orders.
SELECT
    c_custkey AS customer_key,
    sum(o_totalprice)::DECIMAL(24, 2) AS lifetime_value,
    -- The tiers and their bounds, from the lowest value to the highest.
    CASE
        WHEN lifetime_value <= 200000 THEN 'tier1'
        WHEN lifetime_value <= 999999 THEN 'tier4'
        WHEN lifetime_value BETWEEN 1000000 AND 1999999 THEN 'tier3'
        WHEN lifetime_value > 2000000 THEN 'tier2'
    END AS tier_name
FROM raw_customer JOIN raw_orders ON o_custkey = c_custkey
GROUP BY c_custkey
