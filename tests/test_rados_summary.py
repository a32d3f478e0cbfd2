"""rados bench summaries on a small made-up archive: phase routing, integer IOPS and the CV.

The archive is invented for the test: two iterations of 4 KiB cells (one reading sequentially,
one randomly), a write-only 8 KiB cell, results for phases a cell did not run, and one result
whose IOPS is not an integer.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import statistics

from benchlake.plans import cbt

SUITE = "cluster:\n  iterations: 2\nbenchmarks:\n  radosbench:\n    op_size: [4096, 8192]\n"
T = dt.datetime(2024, 4, 1, 10, 0)


def cell(iteration, op_size, extra):
    return f"cluster:\n  benchmark: radosbench\n  iteration: {iteration}\n  op_size: {op_size}\n{extra}"


def result(iops):
    return json.dumps({"Concurrency": 16, "Average IOPS": iops})


def test_rados_summary(spark, scratch):
    base = "r/results"
    docs = [
        ("r/cbt_config.yaml", T, SUITE),
        (f"{base}/00000000/idR/benchmark_config.yaml", T, cell(0, 4096, "  write_only: false\n  readmode:\n")),
        (f"{base}/00000000/idR/write/json_output.0.h1", T + dt.timedelta(minutes=5), result(100)),
        (f"{base}/00000000/idR/write/json_output.1.h1", T + dt.timedelta(minutes=4), result("50")),
        (f"{base}/00000000/idR/write/json_output.2.h1", T, result(12.5)),
        (f"{base}/00000000/idR/seq/json_output.0.h1", T + dt.timedelta(minutes=6), result(200)),
        (f"{base}/00000001/idS/benchmark_config.yaml", T, cell(1, 4096, "  readmode: rand\n")),
        (f"{base}/00000001/idS/write/json_output.0.h1", T + dt.timedelta(hours=2), result(250)),
        (f"{base}/00000001/idS/rand/json_output.0.h1", T + dt.timedelta(hours=3), result(300)),
        (f"{base}/00000001/idS/seq/json_output.0.h1", T, result(999)),
        (f"{base}/00000000/idW/benchmark_config.yaml", T, cell(0, 8192, "  write_only: true\n")),
        (f"{base}/00000000/idW/write/json_output.0.h1", T, result(10)),
        (f"{base}/00000000/idW/seq/json_output.0.h1", T, result(77)),
    ]
    rows = [("r", p, m, len(c), c) for p, m, c in docs]
    spark.createDataFrame(rows, "test_id string, path string, modified timestamp, size long, content string").write.parquet(
        os.path.join(scratch, "archive_docs.parquet")
    )
    got = {(r.mode, r.op_size_kib): (r.iterations, r.total_iops, r.cv_pct, r.ts) for r in cbt.rados_summary(spark, scratch).collect()}
    cv = round(100 * statistics.stdev([150, 250]) / 200.0, 3)
    assert got == {
        ("write", 4.0): (2, 200.0, cv, T + dt.timedelta(hours=2)),
        ("read", 4.0): (1, 200.0, None, T + dt.timedelta(minutes=6)),
        ("randread", 4.0): (1, 300.0, None, T + dt.timedelta(hours=3)),
        ("write", 8.0): (1, 10.0, None, T),
    }
