SELECT day AS full_date, year(day)::INTEGER AS year, month(day)::INTEGER AS month, strftime(day, '%b') AS month_name,
       dayofmonth(day)::INTEGER AS day_of_month, day_name, is_weekend, week(day)::INTEGER AS week_of_year,
       quarter(day)::INTEGER AS quarter, count(pickup_date) AS trips
FROM year_days
LEFT JOIN valid_trips ON pickup_date = day
GROUP BY ALL
