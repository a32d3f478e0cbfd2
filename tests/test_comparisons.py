"""Comparisons, regressions, noisy cells and overlays on small hand-made summary rows."""

from __future__ import annotations

import datetime as dt

from benchlake.operators import compare

SUMMARY = (
    "test_id string, benchmark string, mode string, op_size_kib double, ts timestamp, iterations long, "
    "read_iops double, write_iops double, total_iops double, cv_pct double"
)


def _t(h, m=0):
    return dt.datetime(2024, 4, 1, h, m)


def summaries(spark):
    rows = [
        ("r1", "librbdfio", "read", 4.0, _t(1), 2, 100.0, 0.0, 100.0, 12.5),
        ("r1", "librbdfio", "write", 4.0, _t(2), 2, 0.0, 50.0, 50.0, None),
        ("r1", "radosbench", "read", 4.0, _t(3), 1, None, None, 0.0, None),
        ("r2", "librbdfio", "read", 4.0, _t(5), 2, 94.0, 0.0, 94.0, 3.0),
        ("r2", "librbdfio", "write", 4.0, _t(6), 2, 0.0, 45.0, 45.0, 11.0),
        ("r2", "radosbench", "read", 4.0, _t(7), 1, None, None, 7.0, None),
        ("r2", "librbdfio", "randrw", 8.0, _t(5), 2, 1.0, 1.0, 2.0, None),
        ("r3", "librbdfio", "read", 4.0, _t(5), 2, 80.0, 0.0, 80.0, 9.0),
        ("r4", "librbdfio", "read", 4.0, _t(9), 1, 50.0, None, None, None),
    ]
    return spark.createDataFrame(rows, SUMMARY)


def test_compare_two_runs(spark):
    got = {(r.benchmark, r.mode): (r.delta_pct, r.grade, r.ts) for r in compare.compare_runs(summaries(spark), "r1", "r2").collect()}
    assert got == {
        ("librbdfio", "read"): (-6.0, "WARN", _t(3)),
        ("librbdfio", "write"): (-10.0, "WARN", _t(3)),
        ("radosbench", "read"): (None, None, _t(3)),
    }


def test_run_compared_with_itself_is_unchanged(spark):
    rows = compare.compare_runs(summaries(spark), "r2", "r2").collect()
    assert len(rows) == 4 and all(r.delta_pct == 0.0 and r.grade == "PASS" for r in rows)


def test_all_pairs_and_their_average(spark):
    pairs = compare.compare_all_runs(summaries(spark))
    keys = {(r.test1, r.test2) for r in pairs.collect()}
    assert keys == {("r1", "r2"), ("r2", "r1"), ("r1", "r3"), ("r3", "r1"), ("r2", "r3"), ("r3", "r2")}
    avg = {(r.test1, r.test2): (r.n_deltas, r.avg_delta_pct, r.worst_grade) for r in compare.average_delta(pairs).collect()}
    assert avg[("r1", "r2")] == (2, -8.0, "WARN")
    assert avg[("r1", "r3")] == (1, -20.0, "FAILED")
    # The mean is taken on the rounded deltas 6.383, 11.111 and -100.0: (6.383 + 11.111 - 100) / 3.
    assert avg[("r2", "r1")] == (3, -27.502, "FAILED")


def test_each_run_against_the_one_before(spark):
    got = {(r.benchmark, r.test_id, r.mode): (r.prev_test_id, r.delta_pct) for r in compare.run_vs_previous(summaries(spark)).collect()}
    # r2 and r3 both start at 05:00 for librbdfio; r4 follows the later id of that tie, but has no total.
    assert got == {
        ("librbdfio", "r2", "read"): ("r1", -6.0),
        ("librbdfio", "r2", "write"): ("r1", -10.0),
        ("librbdfio", "r3", "read"): ("r1", -20.0),
        ("radosbench", "r2", "read"): ("r1", None),
    }


def test_noisy_cells_skip_null_cv(spark):
    got = {(r.test_id, r.mode): r.excess for r in compare.noisy_cells(summaries(spark), 10.0).collect()}
    assert got == {("r1", "read"): 2.5, ("r2", "write"): 1.0}


def test_wide_report_orders_sizes_and_places_values(spark):
    from benchlake.operators.summaries import pivot_by_size

    rows = [
        ("r1", "librbdfio", "read", 64.0, _t(1), 2, 1.0, 0.0, 10.0, 1.5),
        ("r1", "librbdfio", "read", 0.5, _t(1), 2, 1.0, 0.0, 20.0, None),
        ("r1", "librbdfio", "read", 4.0, _t(1), 2, 1.0, 0.0, 30.0, 2.5),
        ("r1", "librbdfio", "write", 4.0, _t(1), 2, 0.0, 1.0, 40.0, None),
    ]
    df = spark.createDataFrame(rows, SUMMARY)
    wide = pivot_by_size(df, [64.0, 0.5, 4.0])
    assert wide.columns == [
        "test_id", "benchmark", "mode", "0.5KB", "std-dev-0.5", "4KB", "std-dev-4", "64KB", "std-dev-64",
    ]
    got = {r["mode"]: tuple(r[c] for c in wide.columns[3:]) for r in wide.collect()}
    assert got == {"read": (20.0, None, 30.0, 2.5, 10.0, 1.5), "write": (None, None, 40.0, None, None, None)}
