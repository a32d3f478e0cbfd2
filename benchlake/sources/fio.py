"""fio results: JSON reports and per-second logs.

A cell directory holds one JSON report per client and thread (``json_output.<thread>.<host>``)
and per-second logs (``output.<thread>.<host>_<metric>.<job>.log``). Logs carry only an offset
from the job start, so each log is paired with its report, whose end time minus the runtime gives
the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlake.functions import (
    RADOS_PHASES,
    content_id,
    duration_seconds,
    file_name,
    last_folder,
    middle_dir,
    parent_path,
    strip_ws,
    to_kib,
)
from benchlake.sources import Hold, as_parsed, reject_rows
from benchlake.sources.archive import FIO_LOG_NAME

TRANSPORT_ERROR = "Cannot send after transport endpoint shutdown"
LOG_METRICS = ("iops", "lat")

# Report fields are read as text and cast afterwards, so a field of an unexpected JSON type
# becomes null instead of spoiling the whole document.
_SIDE = T.StructType([T.StructField("iops", T.StringType())])
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("fio version", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("global options", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "jobs",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("jobname", T.StringType()),
                        T.StructField("read", _SIDE),
                        T.StructField("write", _SIDE),
                    ]
                )
            ),
        ),
    ]
)


def fio_reports(docs: DataFrame) -> DataFrame:
    """Every distinct fio report with its validity and parsed header.

    ``reason`` is null for a usable report, else the first of ``empty``, ``transport_error``,
    ``bad_json`` or ``no_jobs``. ``valid`` marks reports that can date their logs (all but the
    first three reasons). Copies are removed once a report is parsed, so whole files aren't shuffled.
    """
    name = file_name("path")
    dir_ = middle_dir("path")
    reports = docs.filter(name.startswith("json_output.") & ~last_folder(dir_).isin(*RADOS_PHASES))
    content = F.col("content")
    parsed = F.from_json(content, REPORT_SCHEMA)
    out = reports.select(
        "test_id",
        "path",
        dir_.alias("cell_dir"),
        name.alias("file"),
        "size",
        "modified",
        content,
        parsed.alias("r"),
        F.try_parse_json(content).isNull().alias("_bad_json"),
    )
    jobs_count = F.coalesce(F.size(F.col("r.jobs")), F.lit(0))
    reason = (
        F.when(F.length(F.regexp_replace(content, r"\s", "")) == 0, "empty")
        .when(content.contains(TRANSPORT_ERROR), "transport_error")
        .when(F.col("_bad_json"), "bad_json")
        .when(jobs_count <= 0, "no_jobs")
    )
    out = out.withColumn("reason", reason).withColumn(
        "valid", F.col("reason").isNull() | (F.col("reason") == "no_jobs")
    )
    opts = F.col("r")["global options"]
    return out.select(
        "test_id",
        "path",
        "cell_dir",
        "file",
        "size",
        "modified",
        "reason",
        "valid",
        F.when(F.col("valid"), F.timestamp_seconds(strip_ws(F.col("r.timestamp")).try_cast("long"))).alias("ts"),
        F.when(F.col("valid"), strip_ws(F.col("r.timestamp_ms")).try_cast("long")).alias("timestamp_ms"),
        F.when(F.col("valid"), F.col("r")["fio version"]).alias("fio_version"),
        F.when(F.col("valid"), to_kib(opts["bs"])).alias("bs_kib"),
        F.when(F.col("valid"), duration_seconds(opts["runtime"])).alias("runtime_s"),
        F.when(F.col("valid"), F.col("r.jobs")).alias("jobs"),
        F.when(~F.col("valid"), content).alias("raw"),
    ).distinct()


def fio_jobs(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per job of every valid report, with truncated IOPS; plus rejected reports."""
    good = reports.filter(F.col("valid")).select(
        "test_id", "cell_dir", "file", "ts", "fio_version", "bs_kib", "runtime_s", F.posexplode("jobs").alias("job_idx", "job")
    )
    read_iops = strip_ws(F.col("job.read.iops")).try_cast("double")
    write_iops = strip_ws(F.col("job.write.iops")).try_cast("double")
    jobs = good.select(
        "test_id",
        "cell_dir",
        "file",
        F.col("job_idx").cast("int"),
        "ts",
        "fio_version",
        "bs_kib",
        "runtime_s",
        F.col("job.jobname").alias("jobname"),
        read_iops.alias("read_iops"),
        write_iops.alias("write_iops"),
        (
            F.coalesce(read_iops.try_cast("long"), F.lit(0)) + F.coalesce(write_iops.try_cast("long"), F.lit(0))
        ).alias("total_iops"),
    )
    rejects = reject_rows(reports.filter(~F.col("valid")), "fio_jobs", F.col("reason"), raw="raw")
    return jobs, rejects


def invalid_fio_reports(reports: DataFrame) -> DataFrame:
    """Reports that cannot be used, with the reason for each."""
    return reports.filter(F.col("reason").isNotNull()).select("test_id", "path", "reason", "size", "modified")


def _log_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of fio logs with the fields encoded in the log's file name."""
    name = file_name("path")
    logs = lines.filter(name.rlike(FIO_LOG_NAME)).distinct()
    parts = F.split(F.col("line"), ",", -1)

    def field(i: int):
        return strip_ws(F.get(parts, i)).try_cast("long")

    return logs.select(
        "test_id",
        "path",
        middle_dir("path").alias("cell_dir"),
        F.regexp_extract(name, FIO_LOG_NAME, 2).alias("host"),
        F.regexp_extract(name, FIO_LOG_NAME, 1).try_cast("int").alias("thread"),
        F.regexp_extract(name, FIO_LOG_NAME, 3).alias("metric"),
        F.regexp_extract(name, FIO_LOG_NAME, 4).try_cast("int").alias("job"),
        F.concat(
            parent_path("path"),
            F.lit("/json_output."),
            F.regexp_extract(name, FIO_LOG_NAME, 1),
            F.lit("."),
            F.regexp_extract(name, FIO_LOG_NAME, 2),
        ).alias("report_path"),
        "line",
        field(0).alias("offset_ms"),
        field(1).alias("value"),
        field(2).try_cast("int").alias("direction"),
    )


def fio_samples(
    lines: DataFrame, reports: DataFrame, metrics=LOG_METRICS, hold: Hold = as_parsed
) -> tuple[DataFrame, DataFrame]:
    """Timestamped samples of fio logs of the given metrics, plus rejected lines and orphan logs.

    ``ts`` = report start (``timestamp_ms`` - runtime) + the line's offset. The result keeps
    ``path`` so that callers can count contributing logs. The join to report start times has one
    row per report on its build side: AQE broadcasts it when it is small and otherwise splits
    skewed log partitions, so one huge log does not land in a single task.
    """
    logs = _log_lines(lines).filter(F.col("metric").isin(*metrics))
    starts = reports.filter(F.col("valid")).select(
        F.col("path").alias("report_path"),
        (F.col("timestamp_ms") - F.col("runtime_s").cast("long") * 1000).alias("start_ms"),
        F.lit(True).alias("_paired"),
    )
    paired = F.coalesce(F.col("_paired"), F.lit(False))
    parsed_ok = F.col("offset_ms").isNotNull() & F.col("value").isNotNull() & F.col("direction").isNotNull()
    joined = hold(logs.join(starts, "report_path", "left").withColumn("line", F.when(~parsed_ok, F.col("line"))))
    samples = joined.filter(paired & parsed_ok).select(
        "test_id",
        "path",
        "cell_dir",
        "host",
        "thread",
        "metric",
        "job",
        "offset_ms",
        "value",
        "direction",
        F.timestamp_millis(F.col("start_ms") + F.col("offset_ms")).alias("ts"),
    )
    bad_lines = reject_rows(joined.filter(paired & ~parsed_ok), "fio_samples", "bad_line", raw="line")
    orphans = (
        joined.filter(~paired)
        .groupBy("test_id", "path", "report_path")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    orphan_rejects = reject_rows(
        orphans, "fio_samples", "orphan_log", raw=F.concat(F.lit("no valid report "), F.col("report_path"))
    )
    return samples, bad_lines.unionByName(orphan_rejects)


def fio_orphan_logs(lines: DataFrame, docs: DataFrame, reports: DataFrame) -> DataFrame:
    """Logs of any metric whose report is missing or invalid, with their distinct line counts."""
    logs = (
        _log_lines(lines)
        .groupBy("test_id", "path", "report_path")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    valid = reports.filter(F.col("valid")).select(F.col("path").alias("report_path"), F.lit(True).alias("_valid"))
    present = docs.select(F.col("path").alias("report_path")).distinct().withColumn("_present", F.lit(True))
    out = logs.join(valid, "report_path", "left").filter(F.col("_valid").isNull())
    out = out.join(present, "report_path", "left")
    return out.select(
        "test_id",
        "path",
        F.when(F.col("_present").isNull(), "missing").otherwise("invalid").alias("reason"),
        F.col("lines").cast("long"),
    )


def fio_sample_ids(samples: DataFrame) -> DataFrame:
    """Samples with a content id; equal sample tuples get equal ids and appear once."""
    keys = ["test_id", "cell_dir", "host", "thread", "metric", "job", "offset_ms", "direction", "value"]
    with_id = samples.select(content_id(*keys).alias("doc_id"), *keys)
    return with_id.dropDuplicates(["doc_id"])
