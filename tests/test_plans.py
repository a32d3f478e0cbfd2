"""Physical plans of the jobs: no cartesian products or nested-loop joins, Python only where needed.

Python runs in two Arrow-batched helpers: YAML settings files and counter trees. Every other job
must stay inside the JVM, and no job may pair rows without an equi-join key.
"""

from __future__ import annotations

import pytest

from benchlake.plans import cbt
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parquet_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(cbt.archive_manifest(spark, small_dir))
    assert "ReadSchema: struct<path:string>" in plan or "struct<path:string>" in plan
    assert "content" not in plan and "line:" not in plan
