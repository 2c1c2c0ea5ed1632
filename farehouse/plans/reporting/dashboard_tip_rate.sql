SELECT payment AS payment_type, count(*) AS trips, sum(tip_amount) AS tips, sum(fare_amount) AS fares,
       100 * tips / nullif(fares, 0) AS tip_rate_pct
FROM covered_trips
GROUP BY payment
