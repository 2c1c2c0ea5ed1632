WITH lines AS (
    SELECT *, trip_date - DATE '2024-01-01' AS number,
           regr_slope(trips, number) OVER (PARTITION BY zone_id) AS slope,
           regr_intercept(trips, number) OVER (PARTITION BY zone_id) AS intercept
    FROM zone_daily_trend
), effects AS (
    SELECT zone_id, slope, intercept, isodow(trip_date) AS weekday, avg(trips - intercept - slope * number) AS effect
    FROM lines
    GROUP BY ALL
), predictions AS (
    SELECT zone_id, day::DATE AS forecast_date,
           intercept + slope * (forecast_date - DATE '2024-01-01') + effect AS trips
    FROM effects
    JOIN range(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS days (day) ON isodow(day) = weekday
)
SELECT zone_id, forecast_date, CASE WHEN trips < 0.000001 THEN 0 ELSE trips END AS predicted_trips FROM predictions
