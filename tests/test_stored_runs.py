"""The record store: folders by id and by run, what a load or an overlay reads of them, and time order."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from benchlake.functions import series_label
from benchlake.operators import compare
from test_comparisons import summaries

DAY = dt.datetime(2024, 3, 1)
ANCHOR = dt.datetime(2025, 1, 1)


def spoil(folder):
    """Put a file there that no reader can read."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-spoiled.parquet"), "w") as f:
        f.write("not a table")


def test_labels_never_repeat(spark):
    last = sum(26**k for k in range(1, 4))
    label = series_label(F.col("id"), width=3)
    assert spark.range(last, last + 1).select(label).first()[0] == "ZZZ"
    try:
        spark.range(last + 1, last + 2).select(label).collect()
    except Exception as error:
        assert "series to label" in str(error)
    else:
        raise AssertionError("a label was given twice")


def test_pairs_of_blocks_give_the_same_comparisons(spark, monkeypatch):
    whole = sorted(map(tuple, compare.compare_all_runs(summaries(spark)).collect()), key=repr)
    monkeypatch.setattr(compare, "RUNS_IN_BLOCK", 1)
    assert sorted(map(tuple, compare.compare_all_runs(summaries(spark)).collect()), key=repr) == whole
    runs = spark.range(300).selectExpr("concat('r', id) AS test1", "id AS test2")
    a, b = compare.in_block_pairs(runs, "test1", runs, "test2", 6)
    met = a.join(b, ["_row", "_column"]).groupBy("_row", "_column").count().collect()
    assert len(met) == 36 and sum(r["count"] for r in met) == 300 * 300 and max(r["count"] for r in met) < 90 * 90
