"""Row-level and column-level access control for trip data."""
