SELECT DISTINCT * EXCLUDE (source_file, staged_at) FROM raw_trips
