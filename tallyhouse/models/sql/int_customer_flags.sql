-- Lifetime value and value flags of each customer that has orders.
SELECT
    c_custkey AS customer_key,
    coalesce(sum(o_totalprice), 0)::DECIMAL(24, 2) AS lifetime_value,
    -- The ranges of lifetime value behind the three flags.
    if(lifetime_value > 3000000, 'Y', 'N') AS is_high_value,
    if(lifetime_value BETWEEN 1000000 AND 2999999, 'Y', 'N') AS is_mid_value,
    if(lifetime_value BETWEEN 0 AND 999999, 'Y', 'N') AS is_low_value
FROM raw_customer JOIN raw_orders ON o_custkey = c_custkey
GROUP BY c_custkey
