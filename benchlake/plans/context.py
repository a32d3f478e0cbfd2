"""Shared intermediates of the end-to-end jobs.

A job is given a data folder (one Parquet table per raw input). ``Archive`` builds, lazily and
once per job, the typed relations that several jobs start from: suite and cell settings, routed
cells, fio reports and jobs, rados results and the summaries. Each property is a plain lazy
DataFrame, so Catalyst sees one plan per job and prunes what that job does not use.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from benchlake.operators import summaries as S
from benchlake.operators.telemetry import process_cpu
from benchlake.sources import as_parsed, configs, fio, rados, snapshots, telemetry, topology
from benchlake.sources.tables import DataFolder
from benchlake.workspace import reliable_checkpoint, stored_table


class Archive:
    """Typed views over the raw tables of one data folder.

    Jobs that store rejects pass ``parse_once``: reports and log lines are then parsed into a stored table, from
    which both the records and the rejects are read. ``docs`` and ``telemetry`` name other tables of
    whole files and telemetry lines than the usual ones. With ``runs``, only these runs are read.
    """

    def __init__(
        self, spark: SparkSession, root: str, parse_once: bool = False,
        docs: str = "archive_docs", telemetry: str = "telemetry_lines", runs: Sequence[str] | None = None,
    ):
        self.hold = partial(stored_table, job="parsed") if parse_once else as_parsed
        self.spark = spark
        self.root = root
        self.raw = DataFolder(spark, root, runs)
        self.table_names = {"docs": docs, "telemetry": telemetry}

    @cached_property
    def docs(self) -> DataFrame:
        return getattr(self.raw, self.table_names["docs"])

    @cached_property
    def telemetry_lines(self) -> DataFrame:
        return getattr(self.raw, self.table_names["telemetry"])

    @cached_property
    def settings(self) -> DataFrame:
        """Parsed settings files, materialised once per job in the shared checkpoint folder.

        Routing, summaries and comparisons reach the settings through several branches of one
        plan; reading a stored copy keeps the YAML helper to a single pass over the files.
        """
        return reliable_checkpoint(configs.parsed_settings(self.docs))

    @cached_property
    def suites_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return configs.suite_configs(self.docs, self.settings)

    @property
    def suites(self) -> DataFrame:
        return self.suites_and_rejects[0]

    @cached_property
    def cells_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return configs.cell_configs(self.docs, self.settings)

    @property
    def cells(self) -> DataFrame:
        return self.cells_and_rejects[0]

    @cached_property
    def routed(self) -> DataFrame:
        return configs.routed_cells(self.cells, self.suites)

    @cached_property
    def fio_reports(self) -> DataFrame:
        return self.hold(fio.fio_reports(self.docs))

    @cached_property
    def fio_jobs_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return fio.fio_jobs(self.fio_reports)

    @property
    def fio_jobs(self) -> DataFrame:
        return self.fio_jobs_and_rejects[0]

    @cached_property
    def fio_samples_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return fio.fio_samples(self.raw.fio_log_lines, self.fio_reports, hold=self.hold)

    @property
    def fio_samples(self) -> DataFrame:
        return self.fio_samples_and_rejects[0]

    @cached_property
    def rados_results_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return rados.rados_results(self.docs)

    @property
    def rados_results(self) -> DataFrame:
        return self.rados_results_and_rejects[0]

    @cached_property
    def rados_samples_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return rados.rados_samples(self.raw.rados_log_lines, self.hold)

    @property
    def rados_samples(self) -> DataFrame:
        return self.rados_samples_and_rejects[0]

    @cached_property
    def fio_totals(self) -> DataFrame:
        return S.fio_iteration_totals(self.fio_jobs, self.routed)

    @cached_property
    def rados_totals(self) -> DataFrame:
        return S.rados_iteration_totals(self.rados_results, self.routed)

    @cached_property
    def fio_summary(self) -> DataFrame:
        return S.fio_summary(self.fio_totals)

    @cached_property
    def rados_summary(self) -> DataFrame:
        return S.rados_summary(self.rados_totals)

    @cached_property
    def summaries(self) -> DataFrame:
        """fio and rados summaries, materialised once: one row per run, mode and size.

        Comparisons join the summaries with themselves; a stored copy keeps each side from
        recomputing the reports, settings and aggregations underneath.
        """
        return reliable_checkpoint(S.union_summaries(self.fio_summary, self.rados_summary))

    @cached_property
    def host_records_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return topology.host_records(self.docs, self.hold)

    @cached_property
    def hosts(self) -> DataFrame:
        return topology.hosts(self.host_records_and_rejects[0])

    @cached_property
    def host_services(self) -> DataFrame:
        return topology.host_services(self.host_records_and_rejects[0])

    @cached_property
    def telemetry_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return telemetry.telemetry_metrics(self.telemetry_lines, hold=self.hold)

    @cached_property
    def process_cpu_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return process_cpu(self.telemetry_lines, self.hosts, self.host_services, self.hold)

    def telemetry_about(self, about: telemetry.AboutFiles) -> tuple[DataFrame, DataFrame]:
        """Telemetry values and per-process CPU, with the columns that ``about`` adds to their files."""
        metrics = telemetry.telemetry_metrics(self.telemetry_lines, hold=self.hold, about=about)[0]
        return metrics, process_cpu(self.telemetry_lines, self.hosts, self.host_services, self.hold, about)[0]

    @cached_property
    def perf_counters_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return snapshots.perf_dump_counters(self.raw.perf_snapshots, self.hold)
