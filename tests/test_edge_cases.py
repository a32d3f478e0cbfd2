"""Dirty inputs, made up for the test, that once slipped through or stopped a job."""

from __future__ import annotations

import datetime as dt

from benchlake.operators.compare import run_vs_previous
from benchlake.sources import fio
from benchlake.sources.rados import rados_results, rados_samples
from benchlake.sources.topology import host_records
from benchlake.workspace import read_back

CELL = "r1/results/00000001/id1"
MARK = "2024-01-02 03:04:05.000000 min lat: 0.1 max lat: 0.2 avg lat: 0.1"
DOC = "test_id string, path string, modified timestamp, size long, content string"
DAY = dt.datetime(2024, 1, 2)


def _log(spark, lines):
    path = f"{CELL}/write/output.0.host1"
    return spark.createDataFrame([("r1", path, i, x) for i, x in enumerate(lines)], "test_id string, path string, line_no int, line string")


def test_a_marker_after_the_totals_dates_nothing(spark):
    row = "1 16 20 4 15.9 16 0.5 0.4"
    good, rejects = rados_samples(_log(spark, [row, "Total time run: 2", MARK]))
    assert good.count() == 0 and rejects.count() == 1
    good, _ = rados_samples(_log(spark, [row, MARK, "Total time run: 2"]))
    assert good.count() == 1


def test_words_that_java_reads_as_numbers_are_rejected(spark):
    good, rejects = rados_samples(_log(spark, [MARK, "1 16 20 4 NaN 16 0.5 0.4", "2 16 20 4 1d 16 0.5 0.4", "3 16 20 4 1 16 - 0.4"]))
    assert good.count() == 1 and rejects.count() == 2


def test_average_iops_must_be_an_integer(spark):
    values = {"100": True, '"100"': True, "100.0": False, "true": False}
    rows = [("r1", f"{CELL}/write/json_output.{i}.host1", DAY, 1, f'{{"Average IOPS": {v}}}') for i, v in enumerate(values)]
    good, rejects = rados_results(spark.createDataFrame(rows, DOC))
    assert good.count() == 2 and rejects.count() == 2


def test_the_latest_host_map_of_a_run_counts(spark):
    rows = [("r1", f"r1/{d}/host_map.json", DAY + dt.timedelta(days=i), 1, f'{{"h1": {{"n": "{i}"}}}}') for i, d in enumerate("ab")]
    good, _ = host_records(spark.createDataFrame(rows, DOC))
    assert [(r.host, '"1"' in r.record) for r in good.collect()] == [("h1", True)]


def test_a_run_without_a_start_is_nobodys_predecessor(spark):
    rows = [("new", "fio", "read", 4.0, 10.0, DAY), ("undated", "fio", "read", 4.0, 20.0, None)]
    summaries = spark.createDataFrame(rows, "test_id string, benchmark string, mode string, op_size_kib double, total_iops double, ts timestamp")
    assert run_vs_previous(summaries).count() == 0


def test_stored_tables_keep_their_types_even_if_empty(spark, scratch):
    rows = spark.createDataFrame([("007", 1)], "test_id string, n int")
    for name, table in (("some", rows), ("none", rows.where("n > 1"))):
        table.write.partitionBy("test_id").parquet(f"{scratch}/{name}")
        assert read_back(table, f"{scratch}/{name}").collect() == table.collect()


def test_logs_without_a_usable_report_are_listed_once(spark):
    """Made-up logs: one with a valid report, one with a broken one, one without any; a line shipped twice."""
    reports = spark.createDataFrame([("r/c/json_output.0.h1", True), ("r/c/json_output.0.h2", False)], "path string, valid boolean")
    lines = [(h, m, f"{t}, 5, 0, 4096") for h in ("h1", "h2", "h3") for m in ("iops", "clat") for t in (1000, 2000, 2000)]
    rows = [("r", f"r/c/output.0.{h}_{m}.1.log", line) for h, m, line in lines] + [("r", "r/c/output.0.h3", "not a log")]
    got = fio.fio_orphan_logs(spark.createDataFrame(rows, "test_id string, path string, line string"), reports.drop("valid"), reports).collect()
    assert {(r.path, r.reason, r.lines) for r in got} == {
        (f"r/c/output.0.{h}_{m}.1.log", reason, 2) for h, reason in (("h2", "invalid"), ("h3", "missing")) for m in ("iops", "clat")}
