WITH sandbox AS (
    FROM (
        FROM main_events WHERE committed_at IS NULL OR committed_at <= '2024-07-01'
        UNION ALL BY NAME
        FROM trip_changes WHERE branch_name = 'sandbox'
    )
    QUALIFY op <> 'D' AND 1 = row_number() OVER (
        PARTITION BY trip_id ORDER BY branch_name = 'sandbox' DESC NULLS LAST, committed_at DESC, change_id DESC
    )
)
SELECT trip_id,
       CASE WHEN s.trip_id IS NULL THEN 'only_main'
            WHEN m.trip_id IS NULL THEN 'only_sandbox'
            ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           CASE WHEN m.pickup_zone_id IS DISTINCT FROM s.pickup_zone_id THEN 'pickup_zone_id' END,
           CASE WHEN m.payment_type_id IS DISTINCT FROM s.payment_type_id THEN 'payment_type_id' END,
           CASE WHEN m.fare_amount IS DISTINCT FROM s.fare_amount THEN 'fare_amount' END,
           CASE WHEN m.total_amount IS DISTINCT FROM s.total_amount THEN 'total_amount' END,
           CASE WHEN m.driver_license IS DISTINCT FROM s.driver_license THEN 'driver_license' END
       ) END AS changed_columns,
       m.total_amount AS main_total,
       s.total_amount AS sandbox_total
FROM merge_trip_changes m
FULL JOIN sandbox s USING (trip_id)
WHERE changed_columns IS DISTINCT FROM ''
