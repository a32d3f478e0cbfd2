"""Readers that turn raw archive tables into typed records.

Each reader takes the DataFrames of raw inputs (whole files or text lines) and returns the typed
records, and most also return a rejects DataFrame in the common layout of :func:`reject_rows`, so
that bad input is set aside with a reason instead of failing a job or silently vanishing.

Readers of large tables take ``hold``, a function that is given the parsed rows before they are split
into records and rejects. One that stores them makes the two share a single parse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_SCHEMA = "dataset string, test_id string, path string, line_no int, reason string, raw string"
REJECT_COLUMNS = ["dataset", "test_id", "path", "line_no", "reason", "raw"]

Hold = Callable[[DataFrame], DataFrame]


def as_parsed(parsed: DataFrame) -> DataFrame:
    """The default ``hold``: parsed rows stay part of the plan."""
    return parsed


def reject_rows(
    df: DataFrame,
    dataset: str,
    reason: Column | str,
    raw: Column | str | None = None,
    line_no: Column | str | None = None,
    path: Column | str = "path",
    test_id: Column | str = "test_id",
) -> DataFrame:
    """Project rows of ``df`` into the common rejects layout."""

    def col(c):
        return F.col(c) if isinstance(c, str) else c

    return df.select(
        F.lit(dataset).alias("dataset"),
        col(test_id).cast("string").alias("test_id"),
        col(path).cast("string").alias("path"),
        (col(line_no) if line_no is not None else F.lit(None)).cast("int").alias("line_no"),
        (F.lit(reason) if isinstance(reason, str) else reason).cast("string").alias("reason"),
        (col(raw) if raw is not None else F.lit(None)).cast("string").alias("raw"),
    )
