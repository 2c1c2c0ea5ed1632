WITH dated AS (
    SELECT source_file, tpep_pickup_datetime AS pickup, date_trunc('month', pickup)::DATE AS month FROM raw_trips
), fullest AS (
    SELECT DISTINCT ON (source_file) source_file, month AS main_month
    FROM dated
    GROUP BY source_file, month
    ORDER BY count(month) DESC, month
)
SELECT source_file, count(*) AS row_count, min(pickup) AS first_pickup, max(pickup) AS last_pickup, main_month,
       count(*) FILTER (month < main_month) AS earlier_rows,
       count(*) FILTER (month > main_month) AS later_rows,
       count(*) FILTER (month IS NULL) AS undated_rows
FROM dated
JOIN fullest USING (source_file)
GROUP BY ALL
