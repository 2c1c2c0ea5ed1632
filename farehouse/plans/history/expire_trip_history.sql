FROM trip_changes WHERE branch_name <> 'main' OR committed_at > '2024-07-01'
UNION
FROM trip_changes
WHERE branch_name = 'main' AND committed_at <= '2024-07-01'
QUALIFY 1 = row_number() OVER (PARTITION BY trip_id ORDER BY committed_at DESC, change_id DESC)
    AND (op <> 'D' OR trip_id IN (SELECT trip_id FROM licensed_trips))
