"""Streaming jobs that incrementally update tables from incoming files.

Rows can arrive months late and must still be processed, so no job sets a watermark. Small state is
kept in Spark's state store. State that grows with the data is kept in the target table: each batch
is reduced independently, then appended or merged into only the affected partitions.

Each job processes all available files and then stops. Rerunning it with the same ``warehouse_dir``
resumes from its checkpoint. ``files_per_batch`` limits the size of a micro-batch.
"""
