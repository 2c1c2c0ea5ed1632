SELECT pickup_hour, count(*) AS trips, sum(total_amount) AS revenue,
       trips / (SELECT count(*) FROM covered_trips) AS share_of_trips
FROM covered_trips
GROUP BY pickup_hour
