-- The staged records, with their payload as JSON if it is one whole object.
SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS object
FROM staged_records
