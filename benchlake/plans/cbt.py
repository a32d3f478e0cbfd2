"""Jobs over block (fio) and native object (rados bench) benchmark archives.

Every function takes a SparkSession and a data folder and returns a DataFrame; parameters have
defaults so each job can run over a whole folder. Jobs that store a result write it under the
shared folder of :mod:`benchlake.workspace` and return the stored table. Readers with ``rejects_to``
store what they could not read there, or in a new shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.operators import summaries as S
from benchlake.plans.context import Archive
from benchlake.sources import archive, fio
from benchlake.sources.tables import DataFolder
from benchlake.workspace import read_back, run_folder, set_rejects_aside

FIO_SAMPLE_COLUMNS = [
    "test_id", "cell_dir", "host", "thread", "metric", "job", "offset_ms", "value", "direction", "ts",
]


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct file of all archives, classified by name, with its row count."""
    raw = DataFolder(spark, root)
    return archive.archive_manifest(
        raw.archive_docs, raw.fio_log_lines, raw.rados_log_lines, raw.telemetry_lines, raw.cos_lines
    )


def suite_configs(spark: SparkSession, root: str, rejects_to: str | None = None) -> DataFrame:
    """One record per run from its suite configuration file."""
    return set_rejects_aside(Archive(spark, root).suites_and_rejects, "suite_configs", rejects_to)


def cell_configs(spark: SparkSession, root: str, rejects_to: str | None = None) -> DataFrame:
    """Typed settings of every cell directory."""
    return set_rejects_aside(Archive(spark, root).cells_and_rejects, "cell_configs", rejects_to)


def routed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose benchmark the run's suite lists, with rados phases."""
    return Archive(spark, root).routed


def fio_jobs(spark: SparkSession, root: str, rejects_to: str | None = None, runs: Sequence[str] | None = None) -> DataFrame:
    """One row per job of every usable fio report."""
    return set_rejects_aside(Archive(spark, root, parse_once=True, runs=runs).fio_jobs_and_rejects, "fio_jobs", rejects_to)


def invalid_fio_reports(spark: SparkSession, root: str) -> DataFrame:
    """fio reports that cannot be used, with the reason."""
    return fio.invalid_fio_reports(Archive(spark, root).fio_reports)


def fio_samples(spark: SparkSession, root: str, rejects_to: str | None = None, runs: Sequence[str] | None = None) -> DataFrame:
    """Timestamped IOPS and latency samples of fio logs."""
    samples = Archive(spark, root, parse_once=True, runs=runs).fio_samples_and_rejects
    return set_rejects_aside(samples, "fio_samples", rejects_to).select(*FIO_SAMPLE_COLUMNS)


def fio_orphan_logs(spark: SparkSession, root: str) -> DataFrame:
    """fio logs without a usable report to date them."""
    a = Archive(spark, root)
    return fio.fio_orphan_logs(a.raw.fio_log_lines, a.docs, a.fio_reports)


def fio_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    """fio samples under stable content ids."""
    return fio.fio_sample_ids(Archive(spark, root).fio_samples)


def fio_cell_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per cell, direction and second: IOPS summed over clients, threads and jobs."""
    samples = Archive(spark, root).fio_samples.filter(F.col("metric") == "iops")
    second = F.floor(F.col("offset_ms") / 1000).cast("long")
    return samples.groupBy("test_id", "cell_dir", "direction", second.alias("second")).agg(
        F.sum("value").cast("long").alias("iops"),
        F.count_distinct("path").alias("logs"),
        F.min("ts").alias("ts"),
    )


def fio_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of latency per cell and direction.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches map-side, so a
    cell holding a large share of all samples never gathers its values in one task.
    """
    samples = Archive(spark, root).fio_samples.filter(F.col("metric") == "lat")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = samples.groupBy("test_id", "cell_dir", "direction").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
    return g.select(
        "test_id",
        "cell_dir",
        "direction",
        "samples",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def fio_summary(spark: SparkSession, root: str) -> DataFrame:
    """fio IOPS per run, mode and block size across iterations, with the CV."""
    return Archive(spark, root).fio_summary.select(*S.SUMMARY_COLUMNS)


def rados_results(spark: SparkSession, root: str, rejects_to: str | None = None) -> DataFrame:
    """rados bench JSON results with integer average IOPS."""
    return set_rejects_aside(Archive(spark, root).rados_results_and_rejects, "rados_results", rejects_to)


def rados_samples(spark: SparkSession, root: str, rejects_to: str | None = None) -> DataFrame:
    """Per-second rados bench samples with wall-clock time."""
    return set_rejects_aside(Archive(spark, root, parse_once=True).rados_samples_and_rejects, "rados_samples", rejects_to)


def rados_summary(spark: SparkSession, root: str) -> DataFrame:
    """rados bench IOPS per run, mode and object size across iterations, with the CV."""
    return Archive(spark, root).rados_summary


def rados_phase_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per rados bench log: sample span, mean throughput and latency figures."""
    samples = Archive(spark, root).rados_samples
    return samples.groupBy("test_id", "cell_dir", "phase", "host", "instance").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg(F.when(F.col("sec") > 0, F.col("cur_mb_s"))).alias("mean_cur_mb_s"),
        F.max("last_lat_s").alias("max_last_lat_s"),
        F.max_by("finished", "sec").alias("final_finished"),
    )


def rados_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-second rados latency per cell and phase.

    Uses the seconds whose latency the log reports: rados bench prints ``-`` for a second with no
    completed operation, which the samples carry as 0, so those seconds are left out. Sketches
    merge map-side, so a cell with a large share of all samples is never gathered in one task.
    """
    samples = Archive(spark, root).rados_samples.filter(F.col("last_lat_s") > 0)
    q = F.percentile_approx("last_lat_s", [0.5, 0.9, 0.99], accuracy)
    g = samples.groupBy("test_id", "cell_dir", "phase").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
    return g.select(
        "test_id",
        "cell_dir",
        "phase",
        "samples",
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p90_s"),
        F.col("q")[2].alias("p99_s"),
    )


def all_summaries(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """fio and rados bench summaries of every run, stored as the summaries table.

    The table is written partitioned by benchmark under ``output`` (a new folder in the shared
    workspace by default) and read back, so later comparisons start from the stored rows.
    """
    target = output or run_folder(spark, "summaries")
    summaries = Archive(spark, root).summaries.select(*S.SUMMARY_COLUMNS)
    summaries.write.mode("errorifexists").partitionBy("benchmark").parquet(target)
    return read_back(summaries, target)


def summaries_of(spark: SparkSession, root: str) -> DataFrame:
    """The summary relation of a data folder, without storing it."""
    return Archive(spark, root).summaries


def noisy_cells(spark: SparkSession, root: str, limit: float = 10.0) -> DataFrame:
    """Summary cells whose IOPS vary by more than ``limit`` percent across iterations."""
    from benchlake.operators.compare import noisy_cells as flag

    return flag(Archive(spark, root).summaries, limit)


def grid_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Full iteration x mode x size grid per run and benchmark, with gaps marked."""
    a = Archive(spark, root)
    return S.grid_coverage(a.fio_totals, a.rados_totals)


def iops_by_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Wide report: per run and mode, IOPS and CV with one column per block size."""
    summaries = Archive(spark, root).summaries
    # One value per block size in use (a handful); listing them orders the columns by size.
    sizes = [r[0] for r in summaries.select("op_size_kib").distinct().collect()]
    return S.pivot_by_size(summaries, sizes)


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: listed benchmarks, cells, hosts, time span and usable result counts."""
    a = Archive(spark, root)
    name = F.substring_index("path", "/", -1)
    # Only host maps are looked into, so no other file's content is shuffled.
    content = F.when(name == "host_map.json", F.col("content")).alias("content")
    files = a.docs.select("test_id", "path", "modified", content).distinct()
    host_keys = F.size(F.json_object_keys("content"))
    base = files.groupBy("test_id").agg(
        F.count_if(name == "benchmark_config.yaml").alias("cells"),
        F.coalesce(F.sum(F.when(host_keys >= 0, host_keys)), F.lit(0)).cast("long").alias("hosts"),
        F.min("modified").alias("first_ts"),
        F.max("modified").alias("last_ts"),
    )
    usable = a.fio_reports.filter(F.col("reason").isNull()).groupBy("test_id").agg(F.count(F.lit(1)).alias("fio_reports"))
    results = a.rados_results.groupBy("test_id").agg(F.count(F.lit(1)).alias("rados_results"))
    suites = a.suites.select("test_id", "benchmarks")
    out = base.join(suites, "test_id", "left").join(usable, "test_id", "left").join(results, "test_id", "left")
    return out.select(
        "test_id",
        F.coalesce("benchmarks", F.array().cast("array<string>")).alias("benchmarks"),
        F.col("cells").cast("long"),
        "hosts",
        "first_ts",
        "last_ts",
        F.coalesce("fio_reports", F.lit(0)).cast("long").alias("fio_reports"),
        F.coalesce("rados_results", F.lit(0)).cast("long").alias("rados_results"),
    )
