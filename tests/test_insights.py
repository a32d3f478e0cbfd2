"""Jobs that explain results, on small hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from benchlake.operators import compare, history
from benchlake.operators.osd_load import osd_load_balance
from benchlake.operators.telemetry import measurement_windows, telemetry_cell_stats, with_phase
from benchlake.plans import loading
from benchlake.sources.telemetry import METRIC_COLUMNS, telemetry_metrics

T0 = dt.datetime(2024, 3, 1)
LINES = "test_id string, path string, line_no int, line string"
HOSTS = "test_id string, host string, roles string, ip string, cpu_count int"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def ms(seconds):
    return int((at(seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_a_restarted_daemon_counts_from_zero(spark):
    """OSD 1 restarts between its second and third snapshot; the fourth lacks its writes."""
    polls = {(1, 0): (100, 10), (1, 10): (160, 30), (1, 20): (25, 5), (1, 30): (40, None), (2, 0): (7, 7), (3, 0): (0, 0), (3, 10): (30, 0)}
    rows = [("r", at(s), "h", osd, c, float(v)) for (osd, s), vs in polls.items() for c, v in zip(("osd.op_r", "osd.op_w"), vs) if v is not None]
    rows += [("r", at(s), "h", 1, c, v) for s, a, b in ((0, 1.0, 10.0), (30, 3.0, 20.0)) for c, v in (("osd.op_latency.sum", a), ("osd.op_latency.avgcount", b))]
    got = {r.osd_id: r for r in osd_load_balance(spark.createDataFrame(rows, "test_id string, ts timestamp, host string, osd_id int, counter string, value double")).collect()}
    assert (got[1].snapshots, got[1].seconds, got[1].reads, got[1].writes) == (4, 30.0, 60 + 25 + 15, 20 + 5)
    assert got[1].ops_per_s == pytest.approx(125 / 30) and got[1].avg_latency_s == pytest.approx(0.2)
    assert (got[2].snapshots, got[2].reads, got[2].ops_per_s, got[2].load_ratio) == (1, None, None, None)
    assert got[3].ops_per_s == 3.0 and got[3].load_ratio == pytest.approx(3 / ((125 / 30 + 3) / 2))


def test_every_sample_is_in_one_phase(spark):
    reports = [("r", "c", True, ms(100), 40), ("r", "c", True, ms(103), 40), ("r", "c", False, ms(500), 1), ("r", "c", True, ms(400), None), ("r", "late", False, None, None)]
    reports = spark.createDataFrame(reports, "test_id string, cell_dir string, valid boolean, timestamp_ms long, runtime_s int")
    cells = spark.createDataFrame([("r", "c", {"ramp": "20S"}), ("r", "late", {"ramp": "x"})], "test_id string, cell_dir string, config map<string,string>")
    times = [0, 42, 43, 62, 63, 100, 101, 500]
    rows = [("r", c, "h", "iostat", "disk", at(t), "sda", None, float(t)) for c in ("c", "late") for t in times]
    samples = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(METRIC_COLUMNS, ["string"] * 5 + ["timestamp", "string", "string", "double"])))
    phased = with_phase(samples, measurement_windows(reports, cells))
    got = {r.value: r.phase for r in phased.filter("cell_dir = 'c'").collect()}
    assert got == {0: "outside", 42: "outside", 43: "ramp", 62: "ramp", 63: "measured", 100: "measured", 101: "outside", 500: "outside"}
    stats = {(r.cell_dir, r.phase): (r.samples, r.avg_value) for r in telemetry_cell_stats(phased, ["phase"]).collect()}
    assert stats == {("c", "outside"): (4, 160.75), ("c", "ramp"): (2, 52.5), ("c", "measured"): (2, 81.5), ("late", "unknown"): (8, sum(times) / 8)}


def test_changed_settings_of_a_run(spark):
    """Made-up runs: one setting added, one removed, one changed, and a time written another way."""
    cells = [("old", "a", {"benchmark": "librbdfio", "time": "60S", "depth": "16", "gone": "1", "same": "x", "void": None}), ("old", "b", {"depth": "32"}),
             ("new", "a", {"benchmark": "other", "time": "60", "depth": "16", "added": "2", "same": "x"}), ("new", "rados", {"depth": "99", "pool": "p"})]
    cells = spark.createDataFrame(cells, "test_id string, cell_dir string, config map<string,string>")
    routed = [("old", "a", "librbdfio", "read", 4.0, []), ("old", "b", "librbdfio", "read", 4.0, []), ("new", "a", "librbdfio", "read", 4.0, []), ("new", "rados", "radosbench", "x", None, ["write", "seq"])]
    routed = spark.createDataFrame(routed, "test_id string, cell_dir string, benchmark string, mode string, op_size_kib double, phases array<string>")
    changes = [("librbdfio", "new", "old", "read", 4.0, -20.0, "FAILED"), ("radosbench", "new", "old", "read", None, 1.0, "PASS")]
    changes = spark.createDataFrame(changes, "benchmark string, test_id string, prev_test_id string, mode string, op_size_kib double, delta_pct double, grade string")
    hosts = spark.createDataFrame([("new", "h1", "osd", "1", 8), ("new", "h2", "osd", "2", 4)], HOSTS)
    services = spark.createDataFrame([("new", "h1", "osd", "1"), ("new", "h2", "osd", "1"), ("new", "h2", "osd", "2"), ("new", "h2", "mon", "7")], "test_id string, host string, service_type string, service_id string")
    got = compare.regression_suspects(changes, compare.run_settings(cells, routed), compare.run_hardware(hosts, services)).collect()
    assert [(r.benchmark, r.changed, r.prev_osds, r.osds, r.prev_cpus, r.cpus) for r in got] == [
        ("librbdfio", ["added", "depth", "gone"], 0, 2, 0, 12), ("radosbench", ["depth", "pool"], 0, 2, 0, 12)]


def test_gateway_runs_compare_by_workload_name(spark):
    def stage(run, workload, op, throughput, ratio):
        return run, workload, "s1", op, {"Throughput": throughput, "Succ-Ratio": ratio}

    rows = [stage("a", "w1-mix", "read", "100", "100%"), stage("a", "w2-mix", "read", "N/A", "50%"), stage("a", "w2-mix", "read", "bad", None), stage("a", "w1-mix", "list", "0", "80%"),
            stage("b", "w9-mix", "read", "45", "74.9%"), stage("b", "w9-mix", "list", "5", "72%"), stage("b", "w9-other", "read", "5", "1%")]
    results = compare.gateway_results(spark.createDataFrame(rows, "test_id string, workload string, stage string, op_type string, fields map<string,string>"))
    got = {r.op_type: (r.workload, r.throughput_delta_pct, r.throughput_grade, r.succ_ratio_delta_pct, r.succ_ratio_grade) for r in compare.compare_gateway_runs(results, "a", "b").collect()}
    assert got == {"read": ("mix", -10.0, "WARN", -0.133, "PASS"), "list": ("mix", None, None, -10.0, "WARN")}
    assert {r.throughput_delta_pct for r in compare.compare_gateway_runs(results, "b", "b").collect()} == {0.0}


def plain_shift(values):
    def off(part):
        return sum((v - statistics.fmean(part)) ** 2 for v in part)

    cuts = [off(values[:k]) + off(values[k:]) for k in range(1, len(values))]
    best = next(k for k, c in enumerate(cuts, 1) if c <= min(cuts) + off(values) / 1e9)
    return best, statistics.fmean(values[:best]), statistics.fmean(values[best:]), 1 - min(cuts) / off(values)


def test_shifts_match_trying_every_cut(spark):
    rng = random.Random(4)
    series = {str(k): [rng.choice([100.0, 103.0, 180.0]) + rng.random() * (k % 3) for _ in range(rng.randrange(2, 30))] for k in range(25)}
    series |= {"flat": [0.1 + 0.2, 0.3, 0.3], "tie": [1.0, 2.0, 1.0], "one": [5.0]}
    rows = [("b", None, None, name, 4.0, f"run{i:03}", v) for name, values in series.items() for i, v in enumerate(values)]
    got = {r.operation: r for r in history.performance_shifts(spark.createDataFrame(rows, "benchmark string, workload string, stage string, operation string, op_size_kib double, test_id string, value double")).collect()}
    assert set(got) == set(series) - {"one"} and (got["flat"].shift_test_id, got["flat"].explained) == ("run001", None)
    for name in set(got) - {"flat"}:
        best, before, after, explained = plain_shift(series[name])
        r = got[name]
        assert (r.runs, r.shift_test_id) == (len(series[name]), f"run{best:03}")
        assert (r.before_mean, r.after_mean, r.delta_pct) == pytest.approx((before, after, 100 * (after - before) / before)) and r.explained == pytest.approx(explained, abs=1e-9)


def test_scorecard_lists_what_blocks_a_run(spark):
    def runs(*ids):
        return spark.createDataFrame([(i,) for i in ids], "test_id string")

    gates = {"health_passed": spark.createDataFrame([("bad", False), ("good", True)], "test_id string, passed boolean"), "space_passed": spark.createDataFrame([("bad", True)], "test_id string, passed boolean")}
    counts = {"results": runs("good", "good", "bad"), "missing_cells": runs("bad"), "noisy_cells": runs(), "unusable_reports": runs("bad", "bad"), "regressed_cells": runs("elsewhere")}
    got = {r.test_id: (r.results, r.unusable_reports, r.blockers) for r in history.run_scorecard(runs("good", "bad", "empty", "good"), gates, counts).collect()}
    assert got == {"good": (2, 0, []), "bad": (1, 2, ["health", "missing", "unusable"]), "empty": (0, 0, ["results"])}


def test_inventory_counts_what_is_in_the_feed(spark, odd_dir):
    counted = {(r.test_id, r.kind): r.records for r in loading.feed_inventory(spark, odd_dir).collect()}
    fed = {(r.test_id, r.dataset): r["count"] for r in loading.all_documents(spark, odd_dir).groupBy("test_id", "dataset").count().collect()}
    assert counted == fed and len({kind for _, kind in counted}) == 21
