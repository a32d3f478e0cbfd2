"""What a reader cannot use is stored with its reason. All inputs here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from benchlake.operators.summaries import pivot_by_size

DAY = dt.datetime(2024, 4, 1)
DOCS = "test_id string, path string, size long, modified timestamp, content string"
LINES = "test_id string, path string, line_no int, line string"
CELL = "run/cell"
TOOL = f"{CELL}/tools-default/h1"


def test_sizes_a_byte_apart_and_no_size_have_their_own_columns(spark):
    sizes = [21 / 1024, 22 / 1024, None]
    df = spark.createDataFrame(
        [("r", "librbdfio", "read", s, i, 1.0) for i, s in enumerate(sizes)],
        "test_id string, benchmark string, mode string, op_size_kib double, total_iops long, cv_pct double",
    )
    row = pivot_by_size(df, sizes).first()
    assert (row["0.0205078125KB"], row["0.021484375KB"], row["no-size"]) == (0, 1, 2)
