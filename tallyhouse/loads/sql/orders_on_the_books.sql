-- Each calendar day with the versions that are valid at its start.
-- uses: calendar_days, order_versions
SELECT date_day, status_code, count(*) AS order_count, sum(total_price) AS total_price
FROM calendar_days
JOIN order_versions ON valid_from <= date_day AND ifnull(valid_to, 'infinity') > date_day
GROUP BY ALL
