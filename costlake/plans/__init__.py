"""Predefined jobs over a directory of landed tables; each takes ``(spark, data_dir)``.

Jobs that write data also take ``out``, a new directory for their tables, logs and checkpoints.
If it is omitted, they write to a scratch directory that lasts for the application's lifetime. The
``sql`` directory contains reference queries that define the expected results.
"""

from datetime import date

from pyspark.sql import SparkSession

from costlake.storage import create_scratch_folder

# Default reporting period: its first and last day, and the week spanning its start.
PERIOD_START = date(2025, 3, 1)
PERIOD_END = date(2025, 3, 31)
PERIOD_BOUNDARY_RANGE = (date(2025, 2, 24), date(2025, 3, 2))


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    return out or create_scratch_folder(spark, "job")
