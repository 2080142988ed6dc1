-- The customers whose tier differs between the first and the last state.
-- uses: orders_by_state
WITH tiers AS (
    SELECT
        state,
        c_custkey AS customer_key,
        sum(o_totalprice)::DECIMAL(24, 2) AS spent,
        CASE
            WHEN spent <= 200000 THEN 'tier1'
            WHEN spent <= 999999 THEN 'tier4'
            WHEN spent BETWEEN 1000000 AND 1999999 THEN 'tier3'
            WHEN spent > 2000000 THEN 'tier2'
        END AS tier
    FROM raw_customer JOIN orders_by_state ON o_custkey = c_custkey
    GROUP BY state, c_custkey
)
SELECT
    customer_key,
    max(tier) FILTER (state = 0) AS old_tier,
    max(tier) FILTER (state = 3) AS new_tier,
    max(spent) FILTER (state = 0) AS old_value,
    max(spent) FILTER (state = 3) AS new_value
FROM tiers
GROUP BY customer_key
HAVING old_tier IS DISTINCT FROM new_tier
