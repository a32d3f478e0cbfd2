"""Per-process CPU and telemetry statistics.

pidstat files have one column per process (``<pid>-<command path>``). Everything that depends
only on a column (daemon label, daemon id, the host's CPU count) is resolved once per file and
column on the small header side, then attached to samples by position, so the large sample side
is joined only once, by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlake.functions import duration_seconds, split_csv
from benchlake.sources import Hold, as_parsed
from benchlake.sources.telemetry import (
    AboutFiles,
    header_lines,
    headless_files,
    kept_values,
    nothing_more,
    parsed_samples,
    telemetry_files,
    with_file,
)

CPU_COLUMNS = ["test_id", "cell_dir", "host", "metric_file", "ts", "pid", "process", "service_id", "value"]
# Daemon labels checked in this order; a later match wins over an earlier one.
DAEMON_COMMANDS = ("ceph-mon", "ceph-osd", "ceph-mgr", "ceph-mds", "ceph-rgw")


def process_label(command: Column) -> Column:
    """'rados' first, then the last daemon name the command contains, then 'Fio'; else null."""
    expr = F.when(command.contains("rados"), "rados")
    for name in reversed(DAEMON_COMMANDS):
        expr = expr.when(command.contains(name), name)
    return expr.when(command.contains("fio"), "Fio")


def resolve_hosts(hosts: DataFrame, *facts: str) -> DataFrame:
    """Alias table ``(test_id, alias, resolved_host, *facts)``: each full host name, and each unambiguous short name.

    A name equal to a host key resolves to it; otherwise a name equal to the first dot-separated
    label of exactly one key resolves to that key. ``facts`` are columns of ``hosts`` to carry along.
    """
    keys = hosts.select("test_id", "host", F.struct("host", *facts).alias("entry")).distinct()
    exact = keys.select("test_id", F.col("host").alias("alias"), "entry", F.lit(0).alias("prio"))
    short = (
        keys.select("test_id", F.substring_index("host", ".", 1).alias("alias"), "entry")
        .groupBy("test_id", "alias")
        .agg(F.count(F.lit(1)).alias("n"), F.first("entry").alias("entry"))
        .filter(F.col("n") == 1)
        .select("test_id", "alias", "entry", F.lit(1).alias("prio"))
    )
    both = exact.unionByName(short)
    found = both.groupBy("test_id", "alias").agg(F.min_by("entry", "prio").alias("entry"))
    return found.select("test_id", "alias", F.col("entry.host").alias("resolved_host"), *[F.col("entry")[c].alias(c) for c in facts])


def process_columns(files: DataFrame, hosts: DataFrame, host_services: DataFrame) -> DataFrame:
    """Per pidstat file: a map from column position to (pid, process, service id) plus the divisor."""
    # One header row per file (copies are already removed), with the file's run, host and metric.
    head = files.filter(F.col("line_no") == 0).select(
        "path", "test_id", "cell_dir", "host", "metric_file", split_csv("line", quoted=True).alias("header")
    )
    aliases = resolve_hosts(hosts)
    head = head.join(aliases, [head["test_id"] == aliases["test_id"], head["host"] == aliases["alias"]], "left").select(
        head["path"], head["test_id"], head["cell_dir"], head["metric_file"], head["header"],
        F.coalesce(aliases["resolved_host"], head["host"]).alias("host"),
    )
    cpus = hosts.select("test_id", "host", F.col("cpu_count").alias("_cpus"))
    head = head.join(cpus, ["test_id", "host"], "left")
    cols = head.select(
        "path", "test_id", "cell_dir", "host", "metric_file", "_cpus", F.posexplode("header").alias("pos", "h")
    ).filter(F.col("pos") > 0)
    command = F.substring_index("h", "/", -1)
    cols = cols.select(
        "*",
        F.substring_index("h", "-", 1).alias("pid"),
        process_label(command).alias("process"),
    ).filter(F.col("process").isNotNull())
    by_pid = (
        host_services.filter(F.col("service_pid").isNotNull())
        .groupBy("test_id", "host", F.col("service_pid").alias("pid"))
        .agg(F.min_by("service_id", "pos").alias("_sid"))
    )
    cols = cols.join(by_pid, ["test_id", "host", "pid"], "left")
    service_id = F.when(F.col("process").isin("Fio", "rados"), "-1").otherwise(F.coalesce("_sid", F.lit("-1")))
    divisor = F.when(F.col("metric_file").startswith("cpu_usage") & (F.col("_cpus") > 0), F.col("_cpus"))
    return cols.groupBy("test_id", "path", "cell_dir", "host", "metric_file").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("pos").cast("int"), F.struct("pid", "process", service_id.alias("service_id"))))
        ).alias("columns"),
        F.first(divisor, ignorenulls=True).alias("divisor"),
    )


def process_cpu(
    lines: DataFrame, hosts: DataFrame, host_services: DataFrame, hold: Hold = as_parsed, about: AboutFiles = nothing_more
) -> tuple[DataFrame, DataFrame]:
    """Per-process CPU from pidstat files, labelled by daemon, matched to daemon ids, normalised.

    Beside CPU_COLUMNS, ``_place`` tells the cell that a value was read from. Columns that ``about`` adds to the
    files come with each of their values.
    """
    is_pidstat = F.col("tool") == "pidstat"
    samples, rejects = parsed_samples(telemetry_files(lines).filter(is_pidstat), hold)
    heads = header_lines(lines).filter(is_pidstat)
    columns = process_columns(heads, hosts, host_services)
    files = about(columns)
    added = [c for c in files.columns if c not in columns.columns]
    cells = with_file(samples, files).select(
        "test_id",
        "cell_dir",
        "host",
        "metric_file",
        *added,
        F.timestamp_millis("ts_ms").alias("ts"),
        "columns",
        "divisor",
        "path",
        "line_no",
        F.posexplode(kept_values()).alias("i", "raw"),
    )
    col = F.element_at(F.col("columns"), (F.col("i") + 1).cast("int"))
    labelled = cells.select("*", col.alias("c")).filter(F.col("c").isNotNull())
    out = labelled.select(
        "test_id",
        "cell_dir",
        "host",
        "metric_file",
        "ts",
        F.col("c.pid").alias("pid"),
        F.col("c.process").alias("process"),
        F.col("c.service_id").alias("service_id"),
        F.when(F.col("divisor").isNotNull(), F.col("raw") / F.col("divisor")).otherwise(F.col("raw")).alias("value"),
        *added,
        F.struct("path", "line_no", "i").alias("_place"),
    )
    return out, rejects.unionByName(headless_files(samples, heads))


def measurement_windows(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Per cell, when all of its fio clients were measuring, and the seconds of ramp-up before.

    Clients start and end some seconds apart, so the window goes from the latest start to the earliest
    end (``from_ms`` to ``to_ms``). A report ends at its timestamp and starts its runtime earlier.
    """
    runtime = F.col("runtime_s").cast("long") * 1000
    timed = reports.filter(F.col("valid") & F.col("timestamp_ms").isNotNull() & runtime.isNotNull())
    windows = timed.groupBy("test_id", "cell_dir").agg(
        F.max(F.col("timestamp_ms") - runtime).alias("from_ms"), F.min("timestamp_ms").alias("to_ms")
    )
    ramp = F.coalesce(duration_seconds(F.col("config")["ramp"]), F.lit(0)).alias("ramp_s")
    ramps = cells.select("test_id", "cell_dir", ramp)
    return windows.join(ramps, ["test_id", "cell_dir"], "left").fillna(0, "ramp_s")


def with_phase(samples: DataFrame, windows: DataFrame) -> DataFrame:
    """Add to each sample its ``phase``: ramp, measured or outside, and unknown in a cell without a window.

    There is one window per cell, so every sample gets exactly one phase.
    """
    at = F.unix_millis("ts")
    phase = (
        F.when(F.col("from_ms").isNull(), "unknown")
        .when(at.between(F.col("from_ms"), F.col("to_ms")), "measured")
        .when((at < F.col("from_ms")) & (at >= F.col("from_ms") - F.col("ramp_s").cast("long") * 1000), "ramp")
        .otherwise("outside")
    )
    return samples.join(windows, ["test_id", "cell_dir"], "left").withColumn("phase", phase).drop("from_ms", "to_ms", "ramp_s")


def telemetry_cell_stats(metrics: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, minimum and maximum per cell, host and metric column."""
    return metrics.groupBy("test_id", "cell_dir", "host", "tool", "metric_file", "metric_stat", "direction", *also_by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def daemon_cpu_by_cell(cpu: DataFrame) -> DataFrame:
    """Mean and peak CPU of each daemon and load-generator process per cell."""
    return (
        cpu.filter(F.col("metric_file").startswith("cpu_usage"))
        .groupBy("test_id", "cell_dir", "host", "process", "service_id")
        .agg(F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg_cpu"), F.max("value").alias("max_cpu"))
    )


def osd_cpu_per_kiops(cpu: DataFrame, jobs: DataFrame, routed: DataFrame) -> DataFrame:
    """Mean cluster-wide OSD CPU per thousand IOPS delivered, for every fio cell."""
    cells = routed.filter(F.col("benchmark") == "librbdfio").select("test_id", "cell_dir", "mode", "op_size_kib")
    iops = jobs.groupBy("test_id", "cell_dir").agg(F.sum("total_iops").alias("cell_iops"))
    per_ts = (
        cpu.filter((F.col("process") == "ceph-osd") & F.col("metric_file").startswith("cpu_usage"))
        .groupBy("test_id", "cell_dir", "ts")
        .agg(F.sum("value").alias("v"))
    )
    osd = per_ts.groupBy("test_id", "cell_dir").agg(F.avg("v").alias("osd_cpu_pct"))
    joined = cells.join(iops, ["test_id", "cell_dir"]).join(osd, ["test_id", "cell_dir"])
    per_k = F.try_divide(F.col("osd_cpu_pct"), F.when(F.col("cell_iops") != 0, F.col("cell_iops") / 1000.0))
    return joined.select(
        "test_id", "cell_dir", "mode", "op_size_kib", F.col("cell_iops").cast("long"), "osd_cpu_pct", per_k.alias("cpu_per_kiops")
    )
