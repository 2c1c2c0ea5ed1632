SELECT grouping(borough) = 0 AS by_borough, grouping(month) = 0 AS by_month, grouping(payment_type) = 0 AS by_payment,
       borough, month, payment_type AS payment_type_id,
       count(*) AS trips, sum(total_amount) AS revenue, sum(fare_amount) AS fares, sum(tip_amount) AS tips
FROM covered_trips
GROUP BY CUBE (borough, month, payment_type)
HAVING trips > 0
