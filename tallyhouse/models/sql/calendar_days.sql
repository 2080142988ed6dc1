-- The reporting calendar of the extract.
SELECT range::DATE AS date_day FROM range(DATE '2020-11-20', DATE '2025-12-20', INTERVAL 1 DAY)
