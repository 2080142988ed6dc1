-- Each run's stored lines joined to the offers stored by then, by month.
-- uses: stored_items_by_run, offers_by_state
SELECT
    run_no,
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS item_count,
    sum(gross_item_sales_amount) AS gross_revenue,
    sum(cost) AS total_expense
FROM stored_items_by_run JOIN offers_by_state AS offer USING (part_key, supplier_key)
WHERE offer.is_first AND offer.state <= run_no
GROUP BY ALL
