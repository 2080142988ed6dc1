-- The first daily value of each cumulative metric in each period.
-- uses: all_time_revenue, cumulative_revenue, weekly_customers, monthly_customers
WITH daily(metric, date_day, metric_value) AS (
    SELECT 'cumulative_revenue_total', * FROM all_time_revenue
    UNION ALL SELECT 'cumulative_revenue_ttm', * FROM cumulative_revenue
    UNION ALL SELECT 'weekly_customers', * FROM weekly_customers
    UNION ALL SELECT 'monthly_customers', * FROM monthly_customers
)
SELECT
    metric, grain, date_trunc(grain, date_day)::DATE AS period_start,
    date_day AS value_date, metric_value
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM daily)
QUALIFY row_number() OVER (PARTITION BY metric, grain, period_start ORDER BY date_day) = 1
