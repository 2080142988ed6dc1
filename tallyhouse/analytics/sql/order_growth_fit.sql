-- A line through the logarithms of each region's monthly order counts.
-- uses: fct_orders, dim_customers
WITH points AS (
    SELECT
        region,
        date_diff('month', DATE '2020-01-01', order_date) AS x,
        ln(count(DISTINCT order_key)) AS y
    FROM fct_orders JOIN dim_customers USING (customer_key)
    WHERE order_date < DATE '2025-11-01'
    GROUP BY ALL
)
SELECT
    region,
    count(*) AS month_count,
    exp(regr_intercept(y, x)) AS base_orders,
    exp(12 * regr_slope(y, x)) AS yearly_growth_factor
FROM points
GROUP BY region
HAVING month_count >= 2
