"""Throughput summaries across iterations.

Two-level aggregation: first a total per (run, iteration, mode, size) over all reports, jobs or
processes, then the mean and spread of those totals per (run, mode, size). Both levels are
ordinary ``groupBy`` aggregates, so Spark combines partial results map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.functions import cv_pct

CELL_KEYS = ["test_id", "iteration", "mode", "op_size_kib"]
SUMMARY_KEYS = ["test_id", "mode", "op_size_kib"]
SUMMARY_COLUMNS = [
    "test_id",
    "benchmark",
    "mode",
    "op_size_kib",
    "ts",
    "iterations",
    "read_iops",
    "write_iops",
    "total_iops",
    "cv_pct",
]
RADOS_PHASE_MODES = {"write": "write", "seq": "read", "rand": "randread"}


def fio_iteration_totals(jobs: DataFrame, routed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per iteration, mode and size: sums of truncated read and write IOPS over reports and jobs.

    Each job's IOPS is truncated before summing. ``extra_keys`` (cell settings from ``routed``)
    keep apart cells that differ only in another setting.
    """
    cells = routed.filter(F.col("benchmark") == "librbdfio").select("test_id", "cell_dir", *CELL_KEYS[1:], *extra_keys)
    joined = jobs.join(cells, ["test_id", "cell_dir"])
    return joined.groupBy(*CELL_KEYS, *extra_keys).agg(
        F.sum(F.col("read_iops").try_cast("long")).alias("read_total"),
        F.sum(F.col("write_iops").try_cast("long")).alias("write_total"),
        F.min("ts").alias("first_ts"),
    )


def fio_summary(totals: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean read and write IOPS per run, mode and size, with the mode-dependent CV.

    The CV needs 2 or more iterations and a positive mean. Modes containing 'read' use the read
    side, then 'write' the write side; 'randrw' uses (sd(read) + sd(write)) / total.
    """
    g = totals.groupBy(*SUMMARY_KEYS, *extra_keys).agg(
        F.count(F.lit(1)).alias("iterations"),
        F.avg("read_total").alias("read_iops"),
        F.avg("write_total").alias("write_iops"),
        F.stddev_samp("read_total").alias("sd_read"),
        F.stddev_samp("write_total").alias("sd_write"),
        F.max_by("first_ts", "iteration").alias("ts"),
    )
    total = F.col("read_iops") + F.col("write_iops")
    mode = F.col("mode")
    formula = (
        F.when(mode.contains("read"), cv_pct("sd_read", "read_iops"))
        .when(mode.contains("write"), cv_pct("sd_write", "write_iops"))
        .when(mode.contains("randrw"), cv_pct(F.col("sd_read") + F.col("sd_write"), total))
    )
    eligible = (F.col("iterations") >= 2) & ((F.col("read_iops") > 0) | (F.col("write_iops") > 0))
    return g.select(
        "test_id",
        F.lit("librbdfio").alias("benchmark"),
        "mode",
        "op_size_kib",
        *extra_keys,
        "ts",
        "iterations",
        "read_iops",
        "write_iops",
        total.alias("total_iops"),
        F.when(eligible, formula).alias("cv_pct"),
    )


def rados_iteration_totals(results: DataFrame, routed: DataFrame) -> DataFrame:
    """Per iteration, mode and size: sum of integer ``Average IOPS`` over processes and hosts.

    A result counts when its cell is a routed rados cell and its phase is one the cell ran.
    """
    cells = routed.filter(F.col("benchmark") == "radosbench").select(
        "test_id", "cell_dir", "iteration", "op_size_kib", "phases"
    )
    phase_mode = F.create_map(*[x for kv in RADOS_PHASE_MODES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    joined = results.join(cells, ["test_id", "cell_dir"]).filter(F.array_contains("phases", F.col("phase")))
    return joined.select("*", phase_mode[F.col("phase")].alias("mode")).groupBy(*CELL_KEYS).agg(
        F.sum("average_iops").alias("total"),
        F.min("ts").alias("first_ts"),
    )


def rados_summary(totals: DataFrame) -> DataFrame:
    """Mean of the iteration totals per run, mode and size, with the sample CV."""
    g = totals.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("iterations"),
        F.avg("total").alias("total_iops"),
        F.stddev_samp("total").alias("sd"),
        F.max_by("first_ts", "iteration").alias("ts"),
    )
    eligible = (F.col("iterations") >= 2) & (F.col("total_iops") > 0)
    return g.select(
        "test_id",
        F.lit("radosbench").alias("benchmark"),
        "mode",
        "op_size_kib",
        "ts",
        "iterations",
        F.lit(None).cast("double").alias("read_iops"),
        F.lit(None).cast("double").alias("write_iops"),
        "total_iops",
        F.when(eligible, cv_pct("sd", "total_iops")).alias("cv_pct"),
    )


def union_summaries(fio: DataFrame, rados: DataFrame) -> DataFrame:
    """Both summary kinds as one relation; ``benchmark`` tells them apart."""
    return fio.select(*SUMMARY_COLUMNS).unionByName(rados.select(*SUMMARY_COLUMNS))


def grid_coverage(fio_totals: DataFrame, rados_totals: DataFrame) -> DataFrame:
    """The full iteration x mode x size grid of each run and benchmark, with gaps marked.

    The distinct values of each dimension are small per run, so the grid is generated inside
    one row per run by exploding the three value lists; no join builds pairs of rows.
    """
    fio = fio_totals.select(
        *CELL_KEYS,
        F.lit("librbdfio").alias("benchmark"),
        (F.coalesce("read_total", F.lit(0)) + F.coalesce("write_total", F.lit(0))).cast("long").alias("total_iops"),
    )
    rados = rados_totals.select(*CELL_KEYS, F.lit("radosbench").alias("benchmark"), F.col("total").cast("long").alias("total_iops"))
    totals = fio.unionByName(rados)
    dims = totals.groupBy("test_id", "benchmark").agg(
        F.collect_set(F.struct(F.col("iteration").alias("v"))).alias("its"),
        F.collect_set(F.struct(F.col("mode").alias("v"))).alias("modes"),
        F.collect_set(F.struct(F.col("op_size_kib").alias("v"))).alias("sizes"),
    )
    grid = (
        dims.select("test_id", "benchmark", F.explode("its").alias("i"), "modes", "sizes")
        .select("test_id", "benchmark", "i", F.explode("modes").alias("m"), "sizes")
        .select(
            "test_id",
            "benchmark",
            F.col("i.v").alias("iteration"),
            F.col("m.v").alias("mode"),
            F.explode("sizes").alias("s"),
        )
        .select("test_id", "benchmark", "iteration", "mode", F.col("s.v").alias("op_size_kib"))
    )
    t = totals.select(
        F.col("test_id").alias("t_test_id"),
        F.col("benchmark").alias("t_benchmark"),
        F.col("iteration").alias("t_iteration"),
        F.col("mode").alias("t_mode"),
        F.col("op_size_kib").alias("t_size"),
        "total_iops",
        F.lit(True).alias("_present"),
    )
    cond = [
        F.col("test_id") == F.col("t_test_id"),
        F.col("benchmark") == F.col("t_benchmark"),
        F.col("iteration").eqNullSafe(F.col("t_iteration")),
        F.col("mode").eqNullSafe(F.col("t_mode")),
        F.col("op_size_kib").eqNullSafe(F.col("t_size")),
    ]
    joined = grid.join(t, cond, "left")
    return joined.select(
        "test_id",
        "benchmark",
        F.col("iteration").cast("int").alias("iteration"),
        "mode",
        "op_size_kib",
        F.coalesce("_present", F.lit(False)).alias("present"),
        "total_iops",
    )


def size_label(kib: float | None) -> str:
    """Column label of a block size: KiB, exact to the byte, e.g. 0.5KB, 4KB, 1024KB; ``no-size`` for none."""
    if kib is None:
        return "no-size"
    return f"{kib:.10f}".rstrip("0").rstrip(".") + "KB"


def pivot_by_size(summaries: DataFrame, sizes: list[float] | None = None) -> DataFrame:
    """Wide report: per run, benchmark and mode, IOPS as ``<size>KB`` and CV as ``std-dev-<size>``."""
    label = F.concat(F.regexp_replace(F.format_number("op_size_kib", 10), r"\.?0+$|,", ""), F.lit("KB"))
    rows = summaries.select(
        "test_id", "benchmark", "mode", F.coalesce(label, F.lit("no-size")).alias("size"), "total_iops", "cv_pct"
    )
    grouped = rows.groupBy("test_id", "benchmark", "mode")
    values = None if sizes is None else [size_label(s) for s in sorted(sizes, key=lambda s: (s is None, s))]
    wide = grouped.pivot("size", values).agg(F.first("total_iops").alias("iops"), F.first("cv_pct").alias("cv"))
    renamed = []
    for c in wide.columns:
        ref = F.col(f"`{c}`")
        if c.endswith("_iops"):
            renamed.append(ref.alias(c[: -len("_iops")]))
        elif c.endswith("_cv"):
            renamed.append(ref.alias("std-dev-" + c[: -len("_cv")].removesuffix("KB")))
        else:
            renamed.append(ref)
    return wide.select(*renamed)
