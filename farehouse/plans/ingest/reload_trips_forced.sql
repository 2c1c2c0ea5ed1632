SELECT * EXCLUDE (staged_at) FROM typed_staged_trips
