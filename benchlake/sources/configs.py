"""Suite and cell configuration files (YAML).

``cbt_config.yaml`` describes a whole run (hosts, iterations, listed benchmarks); each cell
directory's ``benchmark_config.yaml`` holds that cell's settings under ``cluster``. The YAML goes
through :func:`benchlake.functions.yaml_text.yaml_to_json` once; everything after that is Spark
JSON functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.functions import duration_seconds, file_name, middle_dir, strip_ws, to_kib
from benchlake.functions.yaml_text import yaml_to_json
from benchlake.sources import reject_rows

SETTINGS_FILES = ("cbt_config.yaml", "benchmark_config.yaml")


def parsed_settings(docs: DataFrame) -> DataFrame:
    """Distinct suite and cell settings files with their YAML parsed (column ``_yaml``).

    Both kinds go through the YAML helper in one pass. The result has one row per settings file,
    small next to the result and log tables, so jobs that use it several times can materialise
    it once.
    """
    files = docs.filter(file_name("path").isin(*SETTINGS_FILES)).select("test_id", "path", "modified", "content")
    return files.distinct().withColumn("_yaml", yaml_to_json(F.col("content")))


def _settings(docs: DataFrame, parsed: DataFrame | None, name: str) -> DataFrame:
    files = parsed if parsed is not None else parsed_settings(docs)
    return files.filter(file_name("path") == name)


def _json_list(doc: str, path: str):
    return F.coalesce(F.from_json(F.get_json_object(F.col(doc), path), "array<string>"), F.array().cast("array<string>"))


def suite_configs(docs: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One record per run from its ``cbt_config.yaml``, dated by the file's modification time.

    Returns ``(suites, rejects)``; files that are not valid YAML are rejected. ``parsed`` is the
    output of :func:`parsed_settings` when the caller already has it.
    """
    files = _settings(docs, parsed, "cbt_config.yaml")
    good = files.filter(F.col("_yaml.error").isNull()).select(
        "test_id", "path", "modified", F.col("_yaml.doc_json").alias("config_json")
    )
    # A run normally has one suite file; if it has several, the latest one describes it.
    latest = good.groupBy("test_id").agg(F.max_by(F.struct("modified", "path", "config_json"), F.struct("modified", "path")).alias("s"))
    doc = "config_json"
    benchmarks = F.json_object_keys(F.get_json_object(F.col(doc), "$.benchmarks"))
    suites = latest.select(
        "test_id",
        F.col("s.modified").alias("ts"),
        F.col("s.config_json").alias(doc),
    ).select(
        "test_id",
        "ts",
        F.coalesce(benchmarks, F.array().cast("array<string>")).alias("benchmarks"),
        _json_list(doc, "$.cluster.clients").alias("clients"),
        _json_list(doc, "$.cluster.osds").alias("osds"),
        F.get_json_object(F.col(doc), "$.cluster.iterations").try_cast("int").alias("iterations"),
        F.col(doc),
    )
    rejects = reject_rows(
        files.filter(F.col("_yaml.error").isNotNull()), "suite_configs", F.col("_yaml.error"), raw="content"
    )
    return suites, rejects


def cell_configs(docs: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed settings of every cell directory from its ``benchmark_config.yaml``.

    Returns ``(cells, rejects)``. ``config`` keeps every ``cluster`` setting as text; the typed
    columns are read from it with tolerant casts.
    """
    files = _settings(docs, parsed, "benchmark_config.yaml")
    good = files.filter(F.col("_yaml.error").isNull())
    config = F.coalesce(
        F.from_json(F.col("_yaml.cluster_json"), "map<string,string>"), F.create_map().cast("map<string,string>")
    )
    cfg = good.select("test_id", "path", "modified", config.alias("config"))
    readmode = F.col("config")["readmode"]
    cells = cfg.select(
        "test_id",
        middle_dir("path").alias("cell_dir"),
        F.col("config")["benchmark"].alias("benchmark"),
        strip_ws(F.col("config")["iteration"]).try_cast("int").alias("iteration"),
        F.col("config")["mode"].alias("mode"),
        to_kib(F.col("config")["op_size"]).alias("op_size_kib"),
        duration_seconds(F.col("config")["time"]).alias("time_s"),
        F.coalesce(F.col("config")["write_only"] == "true", F.lit(False)).alias("write_only"),
        F.when(readmode != "", readmode).alias("readmode"),
        "config",
        "modified",
    )
    rejects = reject_rows(
        files.filter(F.col("_yaml.error").isNotNull()), "cell_configs", F.col("_yaml.error"), raw="content"
    )
    return cells, rejects


def routed_cells(cells: DataFrame, suites: DataFrame) -> DataFrame:
    """Cells whose benchmark the run's suite lists, tagged ``librbdfio`` or ``radosbench``.

    Rados cells get the phases they ran: always ``write``; unless write-only, ``seq`` when the read
    mode contains 'seq' or is empty, else ``rand`` when it contains 'rand'.
    """
    listed = suites.select("test_id", "benchmarks")
    joined = cells.join(listed, "test_id")
    bench = F.col("benchmark")
    kind = (
        F.when(F.array_contains("benchmarks", "librbdfio") & bench.contains("librbdfio"), "librbdfio")
        .when(F.array_contains("benchmarks", "radosbench") & bench.contains("radosbench"), "radosbench")
    )
    readmode = F.col("readmode")
    read_phase = F.when(readmode.isNull() | (readmode == "") | readmode.contains("seq"), "seq").when(
        readmode.contains("rand"), "rand"
    )
    rados_phases = F.when(
        F.col("write_only"), F.array(F.lit("write"))
    ).otherwise(F.filter(F.array(F.lit("write"), read_phase), lambda p: p.isNotNull()))
    routed = joined.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return routed.select(
        "test_id",
        "cell_dir",
        F.col("kind").alias("benchmark"),
        "iteration",
        "mode",
        "op_size_kib",
        F.when(F.col("kind") == "radosbench", rados_phases).otherwise(F.array().cast("array<string>")).alias("phases"),
    )
