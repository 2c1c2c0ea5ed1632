"""Batch jobs, with one package per subject area.

A job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
tables also accept ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each job's steps are defined alongside it as DataFrame transformations.
"""

from datetime import datetime

# Job defaults: the year of trips that the warehouse covers, and its mid-year cutoff.
YEAR = 2024
MID_YEAR = datetime(YEAR, 7, 1)

# The busiest pickup zone, used as the default for single-zone jobs.
AIRPORT_ZONE = 132
