"""Access to the raw input tables of a data folder.

A data folder holds one Parquet table per raw input: ``archive_docs`` (whole small files of each
archive), ``fio_log_lines``, ``rados_log_lines``, ``telemetry_lines`` and ``cos_lines`` (large text
files as lines), ``host_captures`` and ``daemon_meta`` (captured command output), and the saved
snapshots ``perf_snapshots``, ``health_snapshots``, ``space_passes`` and ``bulk_records``. Runs with a
ramp-up (``ramp_docs``, ``ramp_telemetry_lines``) and gateway suites that run again and again
(``cos_repeat_lines``) have tables of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "archive_docs",
    "fio_log_lines",
    "rados_log_lines",
    "telemetry_lines",
    "cos_lines",
    "host_captures",
    "daemon_meta",
    "perf_snapshots",
    "health_snapshots",
    "space_passes",
    "bulk_records",
    "ramp_docs",
    "ramp_telemetry_lines",
    "cos_repeat_lines",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the data folder ``root``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class DataFolder:
    """Lazy handles on the raw tables of one data folder, or on the rows of the named ``runs`` only."""

    def __init__(self, spark: SparkSession, root: str, runs: Sequence[str] | None = None):
        self.spark = spark
        self.root = root
        self.runs = runs

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            table = read_table(self.spark, self.root, name)
            return table if self.runs is None else table.filter(F.col("test_id").isin(*self.runs))
        raise AttributeError(name)
