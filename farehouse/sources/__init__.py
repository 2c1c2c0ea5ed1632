"""Data sources and sinks: schema definitions, landing file readers and stored tables."""
