-- The clean trips with a listed pickup zone and payment type.
SELECT t.*,
       z.borough,
       month(pickup_at)::INTEGER AS month,
       strftime(pickup_at, '%b') AS month_name,
       ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type] AS payment
FROM valid_trips t
JOIN zone_lookup z ON z.zone_id = t.pulocationid
WHERE payment_type BETWEEN 1 AND 6
