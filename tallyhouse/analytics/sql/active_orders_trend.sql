-- Orders by month, each beside the month before and the same month a year before.
-- uses: fct_orders
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS total_orders,
        count(*) FILTER (status_code = 'O') AS open_orders
    FROM fct_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    (sum(this.open_orders) OVER (ORDER BY this.order_month))::BIGINT AS open_orders_to_date,
    this.open_orders / nullif(last_month.open_orders, 0) AS month_growth,
    this.open_orders / nullif(last_year.open_orders, 0) AS year_growth
FROM months AS this
LEFT JOIN months AS last_month ON last_month.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.order_month = this.order_month - INTERVAL 1 YEAR
