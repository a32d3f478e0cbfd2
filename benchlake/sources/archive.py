"""The archive manifest: every file of every archive, classified by name.

Archives arrive as whole small files (``archive_docs``) and as line tables of large text files.
The manifest lists each distinct path once with its kind, which is the first step of every ingest
and also tells an operator what an archive holds without reading file contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlake.functions import RADOS_PHASES, file_name, last_folder, middle_dir, run_of

FIO_LOG_NAME = r"^output\.([0-9]+)\.([^_/]+)_([^./]+)\.([0-9]+)\.log$"


def file_kind(name: Column, dir_: Column) -> Column:
    """Kind of an archive file, by the first matching rule on its name (case-sensitive)."""
    folder = last_folder(dir_)
    in_phase = folder.isin(*RADOS_PHASES)
    is_csv = name.endswith(".csv")
    return (
        F.when(name == "cbt_config.yaml", "suite_config")
        .when(name == "benchmark_config.yaml", "cell_config")
        .when(name == "host_map.json", "host_map")
        .when(name == "run-history.csv", "cos_history")
        .when(name == "workload-config.xml", "cos_xml")
        .when(name.rlike(FIO_LOG_NAME), "fio_log")
        .when(name.startswith("json_output.") & in_phase, "rados_json")
        .when(name.startswith("json_output."), "fio_json")
        .when(name.startswith("output.") & in_phase, "rados_log")
        .when(is_csv & dir_.contains("tools-default/"), "telemetry")
        .when(is_csv & (name == F.concat(folder, F.lit(".csv"))), "cos_workload")
        .when(is_csv & folder.rlike("^w[0-9]+-"), "cos_stage")
        .otherwise("other")
    )


def archive_manifest(*tables: DataFrame) -> DataFrame:
    """One row per distinct path of the given raw tables, with its kind and row count.

    Only the ``path`` column is read from each table; the count is aggregated map-side before the
    shuffle, so the exchange carries one row per path and partition, not one per line.
    """
    paths = reduce(DataFrame.unionAll, [t.select("path") for t in tables])
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    path = F.col("path")
    return counted.select(
        run_of(path).alias("test_id"),
        path,
        middle_dir(path).alias("dir"),
        file_name(path).alias("name"),
        file_kind(file_name(path), middle_dir(path)).alias("kind"),
        F.col("records").cast("long"),
    )


def docs_named(docs: DataFrame, name: str) -> DataFrame:
    """Distinct archive files with the given file name (rows equal in path are copies)."""
    return docs.filter(F.col("path").endswith("/" + name) | (F.col("path") == name)).distinct()
