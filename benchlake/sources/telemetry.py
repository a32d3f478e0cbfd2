"""Host telemetry CSV files (``tools-default/<host>/<tool>/<dir>/<metric_file>.csv``).

Every file has its own header, so one ``read.csv`` over many files would force one schema on all
of them. Lines are kept as arrays of cells instead: line 0 of each file is its header, later
lines are samples that start with an epoch-millisecond timestamp. Headers are joined to their
samples by path (one header row per path on the build side, so AQE can broadcast it or split a
skewed file), then cells are unpivoted by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlake.functions import decimals_or_null, split_csv
from benchlake.sources import Hold, as_parsed, reject_rows

TELEMETRY_PATH = r"^([^/]+)/(?:(.*)/)?tools-default/([^/]+)/([^/]+)/([^/]+)/([^/]+)\.csv$"

# Header suffixes that carry a direction, in order of precedence, with the direction they give.
DIRECTION_SUFFIXES = (("-read", "read"), ("-write", "write"), ("-tx", "transmit"), ("-rx", "receive"))
METRIC_COLUMNS = ["test_id", "cell_dir", "host", "tool", "metric_file", "ts", "metric_stat", "direction", "value"]
FILE_COLUMNS = ["test_id", "path", "cell_dir", "host", "tool", "metric_file"]

# Adds columns to a table with one row per telemetry file.
AboutFiles = Callable[[DataFrame], DataFrame]


def nothing_more(files: DataFrame) -> DataFrame:
    """The default ``about``: files get no further columns."""
    return files


def telemetry_files(lines: DataFrame) -> DataFrame:
    """Distinct telemetry lines with the path split into run, cell, host, tool and metric file."""
    path = F.col("path")
    return (
        lines.filter(path.rlike(TELEMETRY_PATH))
        .distinct()
        .select(
            "test_id",
            "path",
            "line_no",
            "line",
            F.regexp_extract(path, TELEMETRY_PATH, 2).alias("cell_dir"),
            F.regexp_extract(path, TELEMETRY_PATH, 3).alias("host"),
            # Lines are chosen by tool before copies are removed, so this part is cut out without a pattern.
            F.substring_index(F.substring_index(path, "/", -3), "/", 1).alias("tool"),
            F.regexp_extract(path, TELEMETRY_PATH, 6).alias("metric_file"),
        )
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Line 0 of every telemetry file, chosen by its number first, so that no other line's path is looked at."""
    return telemetry_files(lines.filter(F.col("line_no") == 0))


def headers(files: DataFrame) -> DataFrame:
    """Header cells (line 0) of every file: one row per path."""
    return files.filter(F.col("line_no") == 0).select(*FILE_COLUMNS, split_csv("line", quoted=True).alias("header"))


def parsed_samples(files: DataFrame, hold: Hold = as_parsed) -> tuple[DataFrame, DataFrame]:
    """Sample lines with their timestamp and cells, of which :func:`kept_values` are good; plus rejects.

    The first cell that is not a decimal number drops itself and every cell to its right, and
    its line is also rejected; a line whose timestamp is not an integer is rejected whole.
    """
    # Each step uses the one before more than once, so they are columns of their own: Spark would work out a
    # nested expression anew at every place where it stands.
    cells = files.filter(F.col("line_no") > 0).select("*", split_csv("line", quoted=True).alias("cells"))
    # Spark tests the timestamp before it removes copies, which should not take splitting the whole line.
    first = F.substring_index("line", ",", 1)
    ts_cell = F.when(F.col("line").contains('"'), F.get(F.col("cells"), 0)).otherwise(first)
    read = cells.select(
        "*",
        F.when(ts_cell.rlike(r"^-?[0-9]+$"), ts_cell.try_cast("long")).alias("ts_ms"),
        decimals_or_null(F.slice(F.col("cells"), 2, F.greatest(F.size("cells") - 1, F.lit(0))), "line").alias("values"),
    )
    data = read.select("*", F.array_position(F.transform("values", lambda v: v.isNull()), True).alias("first_bad"))
    reason = F.when(F.col("ts_ms").isNull(), "bad_timestamp").when(F.col("first_bad") > 0, "bad_cell")
    n_kept = F.when(F.col("first_bad") == 0, F.size("values")).otherwise((F.col("first_bad") - 1).cast("int"))
    out = data.select(
        "test_id",
        "path",
        "line_no",
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        "cell_dir",
        "host",
        "tool",
        "metric_file",
        "ts_ms",
        "values",
        n_kept.alias("n_kept"),
        reason.alias("reason"),
    )
    out = hold(out)
    rejects = reject_rows(
        out.filter(F.col("reason").isNotNull()), "telemetry", F.col("reason"), raw="line", line_no="line_no"
    )
    good = out.filter(F.col("ts_ms").isNotNull())
    return good, rejects


def kept_values() -> Column:
    """The leading run of numeric cells of a parsed line.

    Explode this expression, not a column of it: Spark leaves out lines without values ahead of an explode, and
    for a column it would do so by parsing every line a second time.
    """
    return F.slice("values", F.lit(1), F.col("n_kept"))


def headless_files(samples: DataFrame, files: DataFrame) -> DataFrame:
    """One reject per file that has samples but no header to name their columns."""
    lost = samples.join(headers(files).select("path"), "path", "left_anti").groupBy("test_id", "path").count()
    return reject_rows(lost, "telemetry", "no_header", raw=F.concat("count", F.lit(" sample lines")))


def direction_of(header: Column) -> Column:
    expr = None
    for suffix, label in DIRECTION_SUFFIXES:
        expr = (F.when(header.contains(suffix), label) if expr is None else expr.when(header.contains(suffix), label))
    return expr


def metric_stat_of(header: Column) -> Column:
    expr = None
    for suffix, _ in DIRECTION_SUFFIXES:
        stripped = F.replace(header, F.lit(suffix), F.lit(""))
        expr = F.when(header.contains(suffix), stripped) if expr is None else expr.when(header.contains(suffix), stripped)
    return expr.otherwise(header)


def column_labels(header: DataFrame) -> DataFrame:
    """Per file: for every value column, its metric name and direction, worked out once per header."""
    labels = F.transform(
        F.slice(F.col("header"), 2, F.greatest(F.size("header") - 1, F.lit(0))),
        lambda h: F.struct(metric_stat_of(h).alias("metric_stat"), direction_of(h).alias("direction")),
    )
    return header.select(*FILE_COLUMNS, labels.alias("labels"))


def with_file(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed lines with the columns of their file, of which only the path and run are kept per line."""
    return samples.select("test_id", "path", "line_no", "ts_ms", "values", "n_kept").join(files.drop("test_id"), "path")


def telemetry_metrics(
    lines: DataFrame, exclude_tools=("pidstat",), hold: Hold = as_parsed, about: AboutFiles = nothing_more
) -> tuple[DataFrame, DataFrame]:
    """One row per sample timestamp and numeric column of every telemetry file but pidstat's.

    Beside METRIC_COLUMNS, ``_place`` tells the cell that a value was read from. Sample lines are joined to one
    small row per file (its column labels) by path; AQE broadcasts that side when its measured size allows and
    splits a skewed file otherwise. Columns that ``about`` adds to the files come with each of their values.
    """

    def wanted(files: DataFrame) -> DataFrame:
        return files.filter(~F.col("tool").isin(*exclude_tools))

    samples, rejects = parsed_samples(wanted(telemetry_files(lines)), hold)
    heads = wanted(header_lines(lines))
    labels = column_labels(headers(heads))
    files = about(labels)
    added = [c for c in files.columns if c not in labels.columns]
    cells = with_file(samples, files).select(
        "test_id",
        "cell_dir",
        "host",
        "tool",
        "metric_file",
        *added,
        F.timestamp_millis("ts_ms").alias("ts"),
        "labels",
        "path",
        "line_no",
        F.posexplode(kept_values()).alias("pos", "value"),
    )
    label = F.get(F.col("labels"), F.col("pos"))
    metrics = cells.select(
        "test_id",
        "cell_dir",
        "host",
        "tool",
        "metric_file",
        "ts",
        label["metric_stat"].alias("metric_stat"),
        label["direction"].alias("direction"),
        F.col("value").cast("double"),
        *added,
        F.struct("path", "line_no", "pos").alias("_place"),
    )
    return metrics, rejects.unionByName(headless_files(samples, heads))
