"""Laws of the create-only loader and the exports, and the error bound of the latency quantiles."""

from __future__ import annotations

import glob
import json
import math
import os

from pyspark.sql import functions as F

import sql_check
from benchlake.plans import cbt, loading


def test_bulk_export_lines_come_in_action_source_pairs(spark, small_dir, scratch):
    out = os.path.join(scratch, "ndjson")
    pairs = {r.doc_id: r for r in loading.export_bulk_ndjson(spark, small_dir, out).collect()}
    lines = [ln for f in sorted(glob.glob(os.path.join(out, "part-*"))) for ln in open(f).read().splitlines()]
    assert len(lines) == 2 * len(pairs)
    for action, source in zip(lines[0::2], lines[1::2]):
        meta = json.loads(action)["create"]
        assert json.loads(source) == json.loads(pairs[meta["_id"]].source)
        assert json.loads(pairs[meta["_id"]].action) == {"create": meta} and meta["_index"]


def test_latency_quantiles_within_one_percent_of_rank(spark, small_dir):
    samples = cbt.fio_samples(spark, small_dir).filter(F.col("metric") == "lat")
    groups = {}
    for r in samples.select("test_id", "cell_dir", "direction", "value").collect():
        groups.setdefault((r.test_id, r.cell_dir, r.direction), []).append(r.value)
    rows = cbt.fio_latency_quantiles(spark, small_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.test_id, r.cell_dir, r.direction)]
        n = len(values)
        assert r.samples == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1


def test_rados_latency_quantiles_within_one_percent_of_rank(spark, small_dir):
    samples = cbt.rados_samples(spark, small_dir).filter(F.col("last_lat_s") > 0)
    groups = {}
    for r in samples.select("test_id", "cell_dir", "phase", "last_lat_s").collect():
        groups.setdefault((r.test_id, r.cell_dir, r.phase), []).append(r.last_lat_s)
    rows = cbt.rados_latency_quantiles(spark, small_dir).collect()
    assert len(rows) == len(groups) > 0
    for r in rows:
        values = groups[(r.test_id, r.cell_dir, r.phase)]
        n = len(values)
        assert r.samples == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1


def test_rejects_table_gathers_every_reader(spark, odd_dir, scratch):
    rejects = loading.quarantine_rejects(spark, odd_dir, os.path.join(scratch, "rejects"))
    assert rejects.columns == ["dataset", "test_id", "path", "line_no", "reason", "raw"]
    datasets = {r.dataset for r in rejects.select("dataset").distinct().collect()}
    assert {"telemetry", "fio_samples", "bulk_records"} <= datasets
    assert rejects.filter(F.col("reason").isNull()).count() == 0
