"""Jobs that explain results: what limits a cell, when its performance moved, and which runs to trust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchlake.operators import compare, history, limits
from benchlake.operators import summaries as S
from benchlake.plans.context import Archive
from benchlake.plans.cosbench import repeated_results
from benchlake.sources import fio, snapshots


def queue_depth_curve(spark: SparkSession, root: str) -> DataFrame:
    """From which queue depth on does more depth only add latency?"""
    a = Archive(spark, root)
    return limits.queue_depth_curve(limits.fio_cells(a.fio_jobs, a.routed, a.cells), a.fio_samples)


def fio_client_balance(spark: SparkSession, root: str) -> DataFrame:
    """Which client host of a fio cell is slower than the others, so that it distorts the cell's total?"""
    return limits.fio_client_balance(Archive(spark, root).fio_samples)


def iops_correlates(spark: SparkSession, root: str, seconds: int = 10) -> DataFrame:
    """Which disk, network or CPU metric rises and falls with a cell's IOPS?"""
    a = Archive(spark, root)
    return limits.iops_correlates(a.fio_samples, a.telemetry_and_rejects[0], seconds)


def expected_iops(spark: SparkSession, root: str) -> DataFrame:
    """Which fio cells are slower than other runs' results let expect?"""
    a = Archive(spark, root)
    cells = limits.fio_cells(a.fio_jobs, a.routed, a.cells)
    return limits.expected_iops(cells, compare.run_hardware(a.hosts, a.host_services))


def performance_shifts(spark: SparkSession, root: str) -> DataFrame:
    """From which run on did each benchmark cell and gateway operation perform at another level?"""
    return history.performance_shifts(history.performance_series(Archive(spark, root).summaries, repeated_results(spark, root)))


def run_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Which runs' results can be used, and what speaks against the others?"""
    a = Archive(spark, root)
    gates = {
        "health_passed": snapshots.run_health_gate(snapshots.health_verdicts(a.raw.health_snapshots)),
        "space_passed": snapshots.space_stability(snapshots.space_samples(a.docs)[0], a.docs),
    }
    counts = {
        "results": a.summaries,
        "missing_cells": S.grid_coverage(a.fio_totals, a.rados_totals).filter("not present"),
        "noisy_cells": compare.noisy_cells(a.summaries),
        "unusable_reports": fio.invalid_fio_reports(a.fio_reports),
        "regressed_cells": compare.run_vs_previous(a.summaries).filter("grade = 'FAILED'"),
    }
    return history.run_scorecard(a.suites.select("test_id").union(a.cells.select("test_id")), gates, counts)
