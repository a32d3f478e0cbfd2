"""Numeric leaves of JSON objects of any depth.

Counter snapshots nest their counters to a depth that varies between daemons and versions, which
Spark's JSON functions cannot walk without a fixed schema. One vectorised Python function, run
on the executors over Arrow batches, turns each object's text into its list of (dotted key path,
number) pairs; Spark explodes and processes the pairs from there.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAVES = T.ArrayType(
    T.StructType([T.StructField("counter", T.StringType()), T.StructField("value", T.DoubleType())])
)


def numeric_leaves(text: str | None) -> list[dict] | None:
    """(key path joined with '.', number) for every numeric leaf; arrays, text and null are skipped."""
    if text is None:
        return None
    try:
        root = json.loads(text)
    except ValueError:
        return None
    if not isinstance(root, dict):
        return None
    out = []
    stack = [(None, root)]
    while stack:
        prefix, node = stack.pop()
        for key, value in node.items():
            path = key if prefix is None else f"{prefix}.{key}"
            if isinstance(value, dict):
                stack.append((path, value))
            elif isinstance(value, (int, float)) and not isinstance(value, bool):
                out.append({"counter": path, "value": float(value)})
    return out


@F.pandas_udf(LEAVES)
def json_numeric_leaves(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`numeric_leaves` over a batch of JSON object texts."""
    return texts.map(numeric_leaves)
