"""rados bench results: JSON results and console logs.

A rados cell holds one folder per phase (``write``, ``seq``, ``rand``) with a JSON result and a
console log per benchmark process (``json_output.<instance>.<host>``, ``output.<instance>.<host>``).
The console log prints one line per second with the seconds since the start, and periodically a
wall-clock marker line; the first marker, minus 20 seconds, dates the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.functions import (
    DECIMAL_PATTERN,
    RADOS_PHASES,
    drop_last_folder,
    file_name,
    last_folder,
    middle_dir,
    shift_seconds,
    strip_ws,
    utc_timestamp,
)
from benchlake.sources import Hold, as_parsed, reject_rows

RESULT_NAME = r"^json_output\.([0-9]+)\.(.+)$"
LOG_NAME = r"^output\.([0-9]+)\.(.+)$"
MARKER = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}) min lat:"
SAMPLE_COLUMNS = ("cur_ops", "started", "finished", "avg_mb_s", "cur_mb_s", "last_lat_s", "avg_lat_s")
# Seconds between the start of a run and its first wall-clock marker.
MARKER_OFFSET_S = 20


def _phase_files(df: DataFrame, pattern: str) -> DataFrame:
    name = file_name("path")
    dir_ = middle_dir("path")
    return df.filter(name.rlike(pattern) & last_folder(dir_).isin(*RADOS_PHASES)).select(
        "*",
        drop_last_folder(dir_).alias("cell_dir"),
        last_folder(dir_).alias("phase"),
        F.regexp_extract(name, pattern, 2).alias("host"),
        F.regexp_extract(name, pattern, 1).try_cast("int").alias("instance"),
    )


def rados_results(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record per result file with its integer ``Average IOPS``, dated by file time.

    The value may be a JSON integer or text holding only an integer; anything else, and files
    that are not a JSON object, go to rejects.
    """
    files = _phase_files(docs.filter(file_name("path").startswith("json_output.")), RESULT_NAME).distinct()
    v = F.try_parse_json("content")
    parsed = files.select(
        "test_id",
        "path",
        "cell_dir",
        "phase",
        "host",
        "instance",
        "modified",
        "content",
        v.alias("v"),
    )
    is_object = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    iops_text = F.try_variant_get("v", '$["Average IOPS"]', "string")
    iops_type = F.schema_of_variant(F.try_variant_get("v", '$["Average IOPS"]', "variant"))
    whole = iops_type.isin("BIGINT", "STRING") & iops_text.rlike(r"^-?[0-9]+$")
    iops = F.when(whole, iops_text.try_cast("long"))
    checked = parsed.select(
        "*",
        F.when(~is_object, "not_json_object")
        .when(iops_text.isNull(), "missing_average_iops")
        .when(iops.isNull(), "bad_average_iops")
        .alias("reason"),
        iops.alias("average_iops"),
    )
    good = checked.filter(F.col("reason").isNull()).select(
        "test_id",
        "cell_dir",
        "phase",
        "host",
        "instance",
        F.col("modified").alias("ts"),
        "average_iops",
        F.col("content").alias("result_json"),
    )
    rejects = reject_rows(checked.filter(F.col("reason").isNotNull()), "rados_results", F.col("reason"), raw="content")
    return good, rejects


def rados_samples(lines: DataFrame, hold: Hold = as_parsed) -> tuple[DataFrame, DataFrame]:
    """Per-second samples of rados bench console logs with wall-clock time.

    Per-log facts (first ``Total time run:`` line, first marker) are aggregated from the few
    marker and total lines and joined back, so no log ever has to sit whole in one task.
    """
    logs = _phase_files(lines, LOG_NAME).distinct()
    line = F.col("line")
    marker_text = F.regexp_extract(line, MARKER, 1)
    is_marker = line.rlike(MARKER)
    is_total = line.startswith("Total time run:")
    facts = (
        logs.filter(is_marker | is_total)
        .groupBy("path")
        .agg(
            F.min(F.when(is_total, F.col("line_no"))).alias("total_line_no"),
            F.min_by(
                utc_timestamp(marker_text, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.when(is_marker, F.col("line_no"))
            ).alias("first_marker"),
            F.min(F.when(is_marker, F.col("line_no"))).alias("marker_line_no"),
        )
    )
    # Nothing after the totals counts, markers included.
    dated = F.col("total_line_no").isNull() | (F.col("marker_line_no") < F.col("total_line_no"))
    facts = facts.withColumn("first_marker", F.when(dated, F.col("first_marker")))
    tokens = F.split(strip_ws(line), r"\s+")
    is_data = (F.size(tokens) == 8) & F.get(tokens, 0).rlike(r"^[0-9]+$")
    data = logs.filter(is_data).select("*", tokens.alias("tok")).join(facts, "path", "left")
    data = data.filter(F.col("total_line_no").isNull() | (F.col("line_no") < F.col("total_line_no")))

    def num(i: int):
        t = F.get(F.col("tok"), i)
        return F.when(t == "-", F.lit(0.0)).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))

    values = [num(i).alias(c) for i, c in enumerate(SAMPLE_COLUMNS, start=1)]
    typed = data.select(
        "test_id",
        "path",
        "line_no",
        "line",
        "cell_dir",
        "phase",
        "host",
        "instance",
        "first_marker",
        F.get(F.col("tok"), 0).try_cast("int").alias("sec"),
        *values,
    )
    bad_token = F.exists(F.array(*[F.col(c).isNull() for c in SAMPLE_COLUMNS]), lambda x: x)
    reason = F.when(F.col("first_marker").isNull(), "no_marker").when(bad_token, "bad_token")
    typed = hold(typed.withColumn("reason", reason).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
    start = shift_seconds("first_marker", -float(MARKER_OFFSET_S))
    good = typed.filter(F.col("reason").isNull()).select(
        "test_id",
        "cell_dir",
        "phase",
        "host",
        "instance",
        "sec",
        shift_seconds(start, F.col("sec")).alias("ts"),
        *SAMPLE_COLUMNS,
    )
    rejects = reject_rows(
        typed.filter(F.col("reason").isNotNull()), "rados_samples", F.col("reason"), raw="line", line_no="line_no"
    )
    return good, rejects
