"""Column expressions used across readers and operators.

Every helper returns a ``Column`` built from Spark's built-in functions, so it runs inside
whole-stage code generation and never leaves the JVM. Parsing is always tolerant: values that
cannot be read become null (``try_cast``, ``try_divide``, ``try_to_timestamp``) and the callers
route such rows to a rejects table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder names under a rados bench cell that hold one phase each.
RADOS_PHASES = ("write", "seq", "rand")

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"

# Split on commas that are outside double quotes (an even number of quotes follows).
CSV_SPLIT_PATTERN = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- paths -------------------------------------------------------------------------------------


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def run_of(path: Column | str) -> Column:
    """Text before the first '/': the run (archive) a path belongs to."""
    return F.substring_index(_c(path), "/", 1)


def middle_dir(path: Column | str) -> Column:
    """Text between the first and the last '/', empty when there is none."""
    return F.regexp_extract(_c(path), r"^[^/]*/(.*)/[^/]*$", 1)


def parent_path(path: Column | str) -> Column:
    """Path up to (not including) the last '/'."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def last_folder(dir_: Column | str) -> Column:
    """Last component of a folder path (the folder itself when it has no '/')."""
    return F.substring_index(_c(dir_), "/", -1)


def drop_last_folder(dir_: Column | str) -> Column:
    """Folder path without its last component; empty when it has only one."""
    return F.regexp_extract(_c(dir_), r"^(.*)/[^/]*$", 1)


# --- numbers and text --------------------------------------------------------------------------


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, CR)."""
    return F.btrim(_c(col), F.lit(" \t\n\x0b\f\r"))


def to_kib(col: Column | str) -> Column:
    """Bytes, optionally quoted and with a trailing 'B', as KiB with fractions kept."""
    raw = F.regexp_replace(strip_ws(F.regexp_replace(_c(col), '"', "")), "B$", "")
    return F.try_divide(raw.try_cast("double"), F.lit(1024.0))


def duration_seconds(col: Column | str) -> Column:
    """'120S' or '120' as integer seconds; null when not an integer."""
    return F.regexp_replace(strip_ws(_c(col)), "S$", "").try_cast("int")


def is_integer_text(col: Column | str) -> Column:
    return _c(col).rlike(INTEGER_PATTERN)


def decimal_or_null(col: Column | str) -> Column:
    """A cell read as a decimal number, null when it is not one.

    Runs once per telemetry cell, so it trims with ``btrim`` rather than a regular expression.
    """
    c = F.btrim(_c(col), F.lit(" \t\r\n"))
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def decimals_or_null(cells: Column | str, line: Column | str) -> Column:
    """Every cell of ``line`` read as by :func:`decimal_or_null`.

    A line of nothing but digits, signs, points and exponents has no cell that a cast would take and the pattern
    would not (``NaN``, ``1d``), so its cells are cast all at once.
    """
    plain = _c(line).rlike(r"^[-+.,0-9eE]*$")
    return F.when(plain, _c(cells).try_cast("array<double>")).otherwise(F.transform(_c(cells), decimal_or_null))


def clean_number(col: Column | str) -> Column:
    """Report cell as a number: '%' removed, 'N/A' and a bare '-' mean 0, else a decimal or null."""
    c = strip_ws(F.regexp_replace(_c(col), "%", ""))
    return F.when(c.isin("N/A", "-"), F.lit(0.0)).otherwise(
        F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    )


def status_code(col: Column | str) -> Column:
    """Workload or stage state as a code: finished 0, failed 3, cancelled 2, terminated 1, else 4."""
    c = _c(col)
    return (
        F.when(c.contains("finished"), 0)
        .when(c.contains("failed"), 3)
        .when(c.contains("cancelled"), 2)
        .when(c.contains("terminated"), 1)
        .otherwise(4)
        .cast("int")
    )


def split_csv(line: Column | str, quoted: bool = False) -> Column:
    """Split one CSV line into an array of cells.

    A trailing CR is dropped. With ``quoted`` the split ignores commas inside double quotes and
    the quotes are removed from every cell.
    """
    line = _c(line)
    clean = F.when(line.endswith("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)
    plain = F.split(clean, ",", -1)
    if not quoted:
        return plain
    # The quote-aware pattern looks ahead to the end of the line at every comma, so it is only
    # used on lines that hold a quote (typically headers); other lines take the plain split.
    cells = F.split(clean, CSV_SPLIT_PATTERN, -1)
    unquoted = F.transform(cells, lambda c: F.regexp_replace(c, '"', ""))
    return F.when(clean.contains('"'), unquoted).otherwise(plain)


# --- time --------------------------------------------------------------------------------------


def utc_timestamp(text: Column | str, pattern: str) -> Column:
    """Parse zone-less text as a UTC instant, independent of the session time zone."""
    return F.try_to_timestamp(F.concat(_c(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def shift_seconds(ts: Column | str, seconds: Column | float) -> Column:
    """A timestamp moved by a (possibly fractional) number of seconds."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_c(ts)) + (secs * F.lit(1_000_000)).cast("long"))


def iso_utc_text(ts: Column | str) -> Column:
    """Instant as ISO-8601 text with microseconds and a 'Z' suffix."""
    return F.date_format(F.to_utc_timestamp(_c(ts), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


# --- percentages -------------------------------------------------------------------------------


def pct_change(base: Column | str, new: Column | str) -> Column:
    """100 * (new - base) / base rounded half up to 3 places; null for a zero or null base."""
    b, n = _c(base), _c(new)
    return F.round(F.try_divide((n - b) * F.lit(100.0), F.when(b != 0, b)), 3)


def cv_pct(sd: Column | str, mean: Column | str) -> Column:
    """Coefficient of variation in percent, rounded half up to 3 places; null for a zero mean."""
    m = _c(mean)
    return F.round(F.try_divide(_c(sd) * F.lit(100.0), F.when(m != 0, m)), 3)


def grade_delta(delta: Column | str, warn: float = -5.0, fail: float = -10.0) -> Column:
    """PASS above ``warn``; WARN from ``fail`` to ``warn`` inclusive; FAILED below ``fail``."""
    d = _c(delta)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d > warn, "PASS")
        .when(d >= fail, "WARN")
        .otherwise("FAILED")
    )


# --- ids and labels ----------------------------------------------------------------------------


def content_id(*cols: Column | str) -> Column:
    """32 hex digit id of a record's content.

    The record is serialised with its fields in a fixed order and nulls kept, so equal content
    gives equal ids regardless of row order, partitioning or run date.
    """
    fields = [_c(c) for c in cols]
    return F.md5(F.to_json(F.array(*[F.to_json(F.array(f)) for f in fields])))


def series_label(position: Column | str, width: int = 6) -> Column:
    """Bijective base-26 letters for a 1-based position: 1 A, 26 Z, 27 AA, 28 AB...

    Positions that need more than ``width`` letters stop the job rather than get another one's label.
    """
    last = sum(26**k for k in range(1, width + 1))
    position = _c(position).cast("long")
    n = F.when(position <= last, position).otherwise(F.raise_error(F.lit(f"more than {last} series to label")).cast("long"))
    letters = []
    for _ in range(width):
        m = n - 1
        letters.append(F.when(n > 0, F.char((m % 26) + 65)).otherwise(F.lit("")))
        n = F.when(n > 0, F.floor(m / 26)).otherwise(F.lit(0)).cast("long")
    return F.concat(*reversed(letters))
