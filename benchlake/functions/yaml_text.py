"""YAML documents to JSON text.

Spark has no YAML reader, so configuration files go through one small vectorised Python function.
It runs on the executors over Arrow batches of file contents and returns JSON text, which the
callers then query with Spark's JSON functions. Nothing else in the package uses Python per row.
"""

from __future__ import annotations

import datetime as _dt
import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

YAML_RESULT = T.StructType(
    [
        T.StructField("doc_json", T.StringType()),
        T.StructField("cluster_json", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _plain(value):
    """Make a loaded YAML value serialisable as JSON (string keys, text for dates)."""
    if isinstance(value, dict):
        return {_key_text(k): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return value


def _key_text(key) -> str:
    if isinstance(key, bool):
        return "true" if key else "false"
    if key is None:
        return "null"
    return str(key)


def _scalar_text(node, value):
    """A mapping value as text: numbers as written, booleans true/false, empty values null."""
    import yaml

    if isinstance(node, yaml.ScalarNode):
        if value is None:
            return None
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, (int, float)):
            return node.value
        if isinstance(value, str):
            return value
        return json.dumps(_plain(value))
    return json.dumps(_plain(value))


def _convert(text: str | None):
    import yaml

    if text is None:
        return None, None, "no content"
    loader = yaml.SafeLoader(text)
    try:
        node = loader.get_single_node()
        doc = loader.construct_document(node) if node is not None else None
        cluster_texts = None
        if isinstance(node, yaml.MappingNode):
            for key_node, value_node in node.value:
                key = loader.construct_object(key_node, deep=True)
                if key == "cluster" and isinstance(value_node, yaml.MappingNode):
                    cluster_texts = {}
                    for k_node, v_node in value_node.value:
                        k = loader.construct_object(k_node, deep=True)
                        v = loader.construct_object(v_node, deep=True)
                        cluster_texts[_key_text(k)] = _scalar_text(v_node, v)
    except yaml.YAMLError as exc:
        first = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
        return None, None, f"yaml: {first}"
    finally:
        loader.dispose()
    cluster_json = json.dumps(cluster_texts) if cluster_texts is not None else None
    return json.dumps(_plain(doc)), cluster_json, None


@F.pandas_udf(YAML_RESULT)
def yaml_to_json(texts: pd.Series) -> pd.DataFrame:
    """Parse each YAML document; return its JSON, its ``cluster`` mapping as text, or an error."""
    rows = [_convert(t) for t in texts]
    return pd.DataFrame(rows, columns=["doc_json", "cluster_json", "error"])
