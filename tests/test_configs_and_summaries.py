"""Settings files, routing and the fio summary on a small made-up archive.

The archive below is invented for the test: one run with a suite file, three fio cells over two
iterations, a rados cell, a cell of an unlisted benchmark and a settings file that is not YAML.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import statistics

import pytest

from benchlake.plans import cbt

SUITE = """cluster:
  clients: [client0]
  osds:
    - osd0
    - osd1
  iterations: 2
benchmarks:
  librbdfio:
    mode: [randrw]
  radosbench:
    op_size: [4096]
"""


def cell_yaml(benchmark, iteration, mode, op_size, extra=""):
    return f"cluster:\n  benchmark: {benchmark}\n  iteration: {iteration}\n  mode: {mode}\n  op_size: {op_size}\n  time: 120S\n{extra}"


def report(ts, read, write):
    return json.dumps({
        "fio version": "fio-3.19", "timestamp": ts, "timestamp_ms": ts * 1000,
        "global options": {"bs": "4096B", "runtime": "120"},
        "jobs": [{"jobname": "j0", "read": {"iops": read}, "write": {"iops": write}}],
    })


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    t = dt.datetime(2024, 4, 1, 10, 0)
    docs = [
        ("r1", "r1/cbt_config.yaml", t, SUITE),
        ("r1", "r1/results/00000000/idA/benchmark_config.yaml", t, cell_yaml("librbdfio", 0, "randrw", "4096B")),
        ("r1", "r1/results/00000000/idA/json_output.0.client0", t, report(1711965600, 100.7, 50.2)),
        ("r1", "r1/results/00000001/idB/benchmark_config.yaml", t, cell_yaml("librbdfio", 1, "randrw", '"4096"')),
        ("r1", "r1/results/00000001/idB/json_output.0.client0", t, report(1711966600, 120.9, 60.9)),
        ("r1", "r1/results/00000001/idB/json_output.0.client0", t, report(1711966600, 120.9, 60.9)),
        ("r1", "r1/results/00000000/idR/benchmark_config.yaml", t,
         cell_yaml("radosbench", 0, "write", "512", "  write_only: false\n  readmode:\n")),
        ("r1", "r1/results/00000000/idK/benchmark_config.yaml", t, cell_yaml("kvmrbdfio", 0, "read", "4096")),
        ("r1", "r1/results/00000002/idX/benchmark_config.yaml", t, "cluster: [unclosed\n  benchmark: librbdfio"),
    ]
    root = str(tmp_path_factory.mktemp("archive"))
    rows = [(a, b, c, len(d), d) for a, b, c, d in docs]
    df = spark.createDataFrame(rows, "test_id string, path string, modified timestamp, size long, content string")
    df.write.parquet(os.path.join(root, "archive_docs.parquet"))
    return root


def test_suite_settings(spark, archive):
    (row,) = cbt.suite_configs(spark, archive).collect()
    assert row.benchmarks == ["librbdfio", "radosbench"]
    assert row.clients == ["client0"] and row.osds == ["osd0", "osd1"] and row.iterations == 2
    assert json.loads(row.config_json)["cluster"]["iterations"] == 2


def test_cell_settings_and_rejects(spark, archive):
    cells = {r.cell_dir: r for r in cbt.cell_configs(spark, archive).collect()}
    assert set(cells) == {"results/00000000/idA", "results/00000001/idB", "results/00000000/idR", "results/00000000/idK"}
    assert cells["results/00000000/idA"].op_size_kib == 4.0 and cells["results/00000001/idB"].op_size_kib == 4.0
    assert cells["results/00000000/idR"].op_size_kib == 0.5
    assert cells["results/00000000/idA"].time_s == 120
    assert cells["results/00000000/idR"].readmode is None and cells["results/00000000/idR"].write_only is False
    assert cells["results/00000000/idA"].config["iteration"] == "0"


def test_routing_keeps_listed_benchmarks_and_sets_rados_phases(spark, archive):
    routed = {r.cell_dir: (r.benchmark, r.phases) for r in cbt.routed_cells(spark, archive).collect()}
    assert routed == {
        "results/00000000/idA": ("librbdfio", []),
        "results/00000001/idB": ("librbdfio", []),
        "results/00000000/idR": ("radosbench", ["write", "seq"]),
    }


def test_fio_summary_truncates_then_averages(spark, archive):
    (row,) = cbt.fio_summary(spark, archive).collect()
    reads, writes = [100, 120], [50, 60]
    assert (row.iterations, row.read_iops, row.write_iops, row.total_iops) == (2, 110.0, 55.0, 165.0)
    expected_cv = round(100 * (statistics.stdev(reads) + statistics.stdev(writes)) / 165.0, 3)
    assert row.cv_pct == pytest.approx(expected_cv, abs=0.0011)
    assert row.ts == dt.datetime(2024, 4, 1, 10, 16, 40)


def test_grid_marks_every_combination(spark, archive):
    grid = cbt.grid_coverage(spark, archive).collect()
    assert {(r.iteration, r.mode, r.present) for r in grid} == {(0, "randrw", True), (1, "randrw", True)}
    assert sorted(r.total_iops for r in grid) == [150, 180]


def test_run_catalog_counts_files_once(spark, archive):
    (row,) = cbt.run_catalog(spark, archive).collect()
    assert row.benchmarks == ["librbdfio", "radosbench"]
    assert (row.cells, row.hosts, row.fio_reports, row.rados_results) == (5, 0, 2, 0)
    assert row.first_ts == row.last_ts == dt.datetime(2024, 4, 1, 10, 0)


def test_fio_cv_follows_the_mode(spark):
    from benchlake.operators.summaries import fio_summary

    ts = dt.datetime(2024, 1, 1)
    totals = [
        ("r", 0, "randread", 4.0, 100, 0, ts), ("r", 1, "randread", 4.0, 120, 0, ts),
        ("r", 0, "write", 4.0, 0, 50, ts), ("r", 1, "write", 4.0, 0, 70, ts),
        ("r", 0, "randrw", 4.0, 100, 50, ts), ("r", 1, "randrw", 4.0, 120, 60, ts),
        ("r", 0, "rw", 4.0, 100, 50, ts), ("r", 1, "rw", 4.0, 120, 60, ts),
        ("r", 0, "read", 8.0, 100, 0, ts),
        ("r", 0, "read", 16.0, 0, 0, ts), ("r", 1, "read", 16.0, 0, 0, ts),
    ]
    df = spark.createDataFrame(
        totals, "test_id string, iteration int, mode string, op_size_kib double, read_total long, write_total long, first_ts timestamp"
    )
    got = {(r.mode, r.op_size_kib): r.cv_pct for r in fio_summary(df).collect()}
    sd = statistics.stdev
    assert got[("randread", 4.0)] == round(100 * sd([100, 120]) / 110, 3)
    assert got[("write", 4.0)] == round(100 * sd([50, 70]) / 60, 3)
    assert got[("randrw", 4.0)] == pytest.approx(round(100 * (sd([100, 120]) + sd([50, 60])) / 165, 3), abs=0.0011)
    # 'rw' names neither read, write nor randrw; one iteration or a zero mean gives no CV either.
    assert got[("rw", 4.0)] is None and got[("read", 8.0)] is None and got[("read", 16.0)] is None


def test_cell_settings_keep_numbers_as_written(spark, scratch):
    text = (
        "cluster:\n  benchmark: librbdfio\n  iteration: 0\n  iodepth: 032\n  ratio: 1.50\n  write_only: True\n"
        "  readmode: ''\n  note:\n  op_size: 4096B\n  time: 300S\n"
    )
    docs = [("r", "r/results/00000000/idZ/benchmark_config.yaml", dt.datetime(2024, 1, 1), len(text), text)]
    spark.createDataFrame(docs, "test_id string, path string, modified timestamp, size long, content string").write.parquet(
        os.path.join(scratch, "archive_docs.parquet")
    )
    (row,) = cbt.cell_configs(spark, scratch).collect()
    assert row.config["iodepth"] == "032" and row.config["ratio"] == "1.50"
    assert row.config["write_only"] == "true" and row.write_only is True
    assert row.config["note"] is None and row.readmode is None
    assert (row.op_size_kib, row.time_s, row.iteration) == (4.0, 300, 0)


def test_invalid_suite_file_is_rejected_not_read(spark):
    from benchlake.sources import configs

    good = "cluster:\n  clients: [a]\nbenchmarks:\n  radosbench: {}\n"
    bad = "cluster: [unclosed\nbenchmarks:\n  librbdfio: {}\n"
    docs = spark.createDataFrame(
        [("g", "g/cbt_config.yaml", dt.datetime(2024, 1, 1), len(good), good),
         ("b", "b/cbt_config.yaml", dt.datetime(2024, 1, 1), len(bad), bad)],
        "test_id string, path string, modified timestamp, size long, content string",
    )
    suites, rejects = configs.suite_configs(docs)
    assert [(r.test_id, r.benchmarks, r.clients, r.iterations) for r in suites.collect()] == [("g", ["radosbench"], ["a"], None)]
    (rej,) = rejects.collect()
    assert (rej.dataset, rej.test_id, rej.path, rej.raw) == ("suite_configs", "b", "b/cbt_config.yaml", bad)
    assert rej.reason.startswith("yaml")
