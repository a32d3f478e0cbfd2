"""Saved cluster snapshots: OSD performance counters, health status and space-test logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.functions.json_tree import json_numeric_leaves
from benchlake.sources import Hold, as_parsed, reject_rows
from benchlake.sources.archive import docs_named

# Each saved file holds polls of several OSDs; ``data`` stays JSON text for the counter walk.
SNAPSHOT_SCHEMA = (
    "array<struct<_source: struct<date: string, hostname: string, osd_id: string, data: string>>>"
)
TOLERATED_WARNING = "too few PGs per OSD"
HEALTH_SCHEMA = "struct<health: struct<status: string, checks: map<string, struct<summary: struct<message: string>>>>>"


def flatten_counters(polls: DataFrame) -> DataFrame:
    """Rows of ``(path, test_id, ts, host, osd_id, data text)`` to one row per numeric counter.

    The walk over each counter tree runs in one Arrow-batched function on the executors; the
    explode into rows and everything after it are Spark operators.
    """
    leaves = polls.select("test_id", "ts", "host", "osd_id", F.explode(json_numeric_leaves("data")).alias("leaf"))
    return leaves.select("test_id", "ts", "host", "osd_id", F.col("leaf.counter").alias("counter"), F.col("leaf.value").alias("value"))


def perf_dump_rows(snapshots: DataFrame, hold: Hold = as_parsed) -> tuple[DataFrame, DataFrame]:
    """One row per polled OSD of every snapshot file; plus files that are not such an array."""
    files = snapshots.distinct()
    parsed = files.select("path", "test_id", "content", F.from_json("content", SNAPSHOT_SCHEMA).alias("a"))
    is_array = F.coalesce(F.schema_of_variant(F.try_parse_json("content")).startswith("ARRAY"), F.lit(False))
    parsed = parsed.withColumn("bad", ~is_array | F.col("a").isNull())
    parsed = hold(parsed.withColumn("content", F.when(F.col("bad"), F.col("content"))))
    bad = F.col("bad")
    polls = parsed.filter(~bad).select("path", "test_id", F.explode("a").alias("e")).select(
        "path",
        "test_id",
        F.try_to_timestamp(F.col("e._source.date")).alias("ts"),
        F.col("e._source.hostname").alias("host"),
        F.col("e._source.osd_id").try_cast("int").alias("osd_id"),
        F.col("e._source.data").alias("data"),
    )
    rejects = reject_rows(parsed.filter(bad), "perf_dump_counters", "not_a_snapshot_array", raw="content")
    return polls, rejects


def perf_dump_counters(snapshots: DataFrame, hold: Hold = as_parsed) -> tuple[DataFrame, DataFrame]:
    """One row per snapshot and numeric counter; no rates are derived."""
    polls, bad_files = perf_dump_rows(snapshots, hold)
    return flatten_counters(polls), bad_files


def health_verdicts(snapshots: DataFrame) -> DataFrame:
    """Whether each saved cluster status allows benchmarking to proceed."""
    valid = F.try_parse_json("status_json").isNotNull()
    parsed = F.when(valid, F.from_json("status_json", HEALTH_SCHEMA))
    rows = snapshots.select("test_id", "ts", parsed.alias("p"))
    checks = F.array_sort(F.map_entries(F.col("p.health.checks")))
    messages = F.coalesce(
        F.filter(F.transform(checks, lambda e: e["value"]["summary"]["message"]), lambda m: m.isNotNull()),
        F.array().cast("array<string>"),
    )
    status = F.col("p.health.status")
    typed = rows.select("test_id", "ts", status.alias("status"), messages.alias("messages"))
    passed = F.when(F.col("status") == "HEALTH_OK", True).when(
        F.col("status") == "HEALTH_WARN",
        (F.size("messages") > 0) & F.forall("messages", lambda m: m.contains(TOLERATED_WARNING)),
    )
    return typed.select("test_id", "ts", "status", "messages", F.coalesce(passed, F.lit(False)).alias("passed"))


def run_health_gate(verdicts: DataFrame) -> DataFrame:
    """Per run: snapshot count, failures, overall pass and the first failure time."""
    return verdicts.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(~F.col("passed")).alias("failed"),
        (F.count_if(~F.col("passed")) == 0).alias("passed"),
        F.min(F.when(~F.col("passed"), F.col("ts"))).alias("first_failure"),
    )


def space_samples(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bytes-per-object samples from metadata space-test logs; plus unreadable values."""
    files = docs_named(docs, "rados_kb_md_per_obj.log")
    lines = files.select(
        "test_id", "path", "modified", F.posexplode(F.split("content", "\n")).alias("line_no", "line")
    ).filter(F.col("line").startswith("bytes per object used"))
    token = F.get(F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+"), 4)
    typed = lines.select(
        "*", F.when(token.rlike(r"^-?[0-9]+$"), token.try_cast("long")).alias("sample")
    )
    good = typed.filter(F.col("sample").isNotNull()).select("test_id", "path", "modified", "sample")
    rejects = reject_rows(typed.filter(F.col("sample").isNull()), "space_stability", "bad_sample", raw="line", line_no="line_no")
    return good, rejects


def space_stability(samples: DataFrame, docs: DataFrame, limit: float = 10.0) -> DataFrame:
    """Per run: spread of bytes per object, and a pass when the population CV is within ``limit``."""
    measured = docs_named(docs, "rados_kb_md_per_obj.log").groupBy("test_id").agg(F.max("modified").alias("measured_at"))
    stats = samples.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sample").cast("double").alias("min"),
        F.max("sample").cast("double").alias("max"),
        F.avg("sample").alias("mean"),
        F.stddev_pop("sample").alias("sd"),
    )
    cv = F.round(F.try_divide(F.col("sd") * 100.0, F.when(F.col("mean") != 0, F.col("mean"))), 3)
    out = stats.join(measured, "test_id", "left").select(
        "test_id", "measured_at", "n", "min", "max", "mean", cv.alias("cv_pct")
    )
    return out.withColumn("passed", F.coalesce(F.col("cv_pct") <= F.lit(limit), F.lit(False)))


def space_per_object(passes: DataFrame) -> DataFrame:
    """Bytes used per object written in each pass, by integer division toward zero."""
    per = F.when(F.col("objects") != 0, F.expr("(after_bytes - before_bytes) div objects"))
    return passes.select("test_id", "pass_no", per.cast("long").alias("bytes_per_object"))
