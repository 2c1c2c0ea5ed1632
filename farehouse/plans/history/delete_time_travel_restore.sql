WITH everything AS (
    SELECT count(*) AS row_count, sum(total_amount) AS total_amount FROM licensed_trips
), left_over AS (
    SELECT count(*), sum(total_amount) FROM licensed_trips WHERE (payment_type_id > 3) IS NOT TRUE
)
SELECT unnest(['created', 'as_of_before_delete']) AS stage, true AS table_exists, * FROM everything
UNION ALL
SELECT unnest(['after_delete', 'restored']), true, * FROM left_over
UNION ALL
SELECT 'dropped', false, NULL, NULL
