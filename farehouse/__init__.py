"""A data warehouse for metered taxi trips, built with Spark jobs.

``plans`` and ``streaming`` contain the jobs. They are composed from ``sources`` (readers and persisted
tables), ``operators`` (DataFrame transformations) and ``functions`` (column expressions).
"""
