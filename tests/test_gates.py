"""Health and space gates and rados log rules on small made-up inputs, including malformed rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from benchlake.sources import rados

T0 = dt.datetime(2024, 4, 1, 12, 0)


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def status(state, *messages):
    checks = {f"CHECK_{i}": {"summary": {"message": m}} for i, m in enumerate(messages)}
    return json.dumps({"health": {"status": state, "checks": checks}})


def test_rados_logs_without_marker_are_rejected(spark):
    header = "  sec Cur ops   started  finished  avg MB/s  cur MB/s last lat(s)  avg lat(s)"
    marked = [
        "hints = 1", header,
        "    0       0         0         0         0         0           -           0",
        "    1      16       765       749     5.852     5.852  9.5e-05   0.0282302",
        "2024-04-17 02:55:54.531914 min lat: 0.002997 max lat: 0.317703 avg lat: 0.012702",
        "    2      16      1586      1570     6.133     6.414  oops  0.00708743",
        "Total time run:         2.0",
        "    3      16      1586      1570     6.133     6.414  0.1  0.1",
    ]
    unmarked = ["hints = 1", header, "    0       0         0         0         0         0           -           0"]
    rows = [("t", "t/c/id1/write/output.0.h1", i, line) for i, line in enumerate(marked)]
    rows += [("t", "t/c/id2/seq/output.1.h1", i, line) for i, line in enumerate(unmarked)]
    lines = spark.createDataFrame(rows, "test_id string, path string, line_no int, line string")
    good, rejects = rados.rados_samples(lines)
    got = [(r.sec, r.ts, r.last_lat_s) for r in good.orderBy("sec").collect()]
    start = dt.datetime(2024, 4, 17, 2, 55, 34, 531914)
    assert got == [(0, start, 0.0), (1, start + dt.timedelta(seconds=1), 9.5e-05)]
    reasons = sorted((r.path.split("/")[2], r.reason) for r in rejects.collect())
    assert reasons == [("id1", "bad_token"), ("id2", "no_marker")]
    assert good.filter(F.col("cell_dir") != "c/id1").count() == 0
