-- Every day of the year.
SELECT day::DATE AS day, strftime(day, '%a') AS day_name, isodow(day) > 5 AS is_weekend
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS days (day)
