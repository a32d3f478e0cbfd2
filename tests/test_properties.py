"""Properties that hold for any input: partitioning does not change results, and every input line
is either accepted or rejected."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import sql_check
from benchlake.plans import cbt
from benchlake.sources import fio, telemetry as telemetry_source


def test_every_fio_line_is_a_sample_or_a_reject(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "fio_log_lines.parquet"))
    docs = spark.read.parquet(os.path.join(odd_dir, "archive_docs.parquet"))
    samples, rejects = fio.fio_samples(lines, fio.fio_reports(docs))
    name = F.substring_index("path", "/", -1)
    wanted = lines.filter(name.rlike(r"^output\.[0-9]+\.[^_/]+_(iops|lat)\.[0-9]+\.log$")).distinct()
    bad = rejects.filter(F.col("reason") == "bad_line").count()
    orphan_lines = (
        rejects.filter(F.col("reason") == "orphan_log").select("path")
        .join(wanted.select("path", "line"), "path").count()
    )
    assert samples.count() + bad + orphan_lines == wanted.count()


def test_every_telemetry_line_is_kept_or_rejected(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "telemetry_lines.parquet"))
    files = telemetry_source.telemetry_files(lines)
    data_lines = files.filter(F.col("line_no") > 0)
    good, rejects = telemetry_source.parsed_samples(files)
    whole = good.filter(F.col("reason").isNull()).count()
    partial = good.filter(F.col("reason") == "bad_cell").count()
    rejected = rejects.groupBy("reason").count().collect()
    counts = {r.reason: r["count"] for r in rejected}
    assert counts.get("bad_cell", 0) == partial
    assert whole + partial + counts.get("bad_timestamp", 0) == data_lines.count()


def test_telemetry_lines_are_parsed_once(spark, odd_dir):
    """No condition on parsed values may reach the raw lines, where it would parse each of them again."""
    lines = spark.read.parquet(os.path.join(odd_dir, "telemetry_lines.parquet"))
    plan = telemetry_source.telemetry_metrics(lines)[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(trim(") == 1


def test_sample_ids_are_one_per_distinct_sample_and_stable(spark, odd_dir):
    keys = ["test_id", "cell_dir", "host", "thread", "metric", "job", "offset_ms", "direction", "value"]
    distinct = cbt.fio_samples(spark, odd_dir).select(*keys).distinct().count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = cbt.fio_sample_ids(spark, odd_dir)
        rows_a = {(r.doc_id, tuple(r[k] for k in keys)) for r in first.collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        rows_b = {(r.doc_id, tuple(r[k] for k in keys)) for r in cbt.fio_sample_ids(spark, odd_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows_a == rows_b
    assert len(rows_a) == distinct == len({d for d, _ in rows_a})
    assert all(len(d) == 32 and d == d.lower() and int(d, 16) >= 0 for d, _ in rows_a)
