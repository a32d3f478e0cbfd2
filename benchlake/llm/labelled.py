"""Bounded samples of labelled documents, for training classifiers on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Sample:
    """Whole texts with a 0/1 label, and each row's weight that restores the shares of the classes."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> Sample:
    """At most `per_class` documents of each class, picked by a hash of their id.

    Rows whose label is neither 0 nor 1 are left out, as are labels without a document.
    """
    known = labels.select(id_col, F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    sizes = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    picked = [known.where(F.col("_label") == k).orderBy(F.xxhash64(id_col), id_col).limit(per_class) for k in (0, 1)]
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(picked[0].union(picked[1])), id_col)
    table = rows.orderBy(F.xxhash64(id_col), id_col).select("_text", "_label").toArrow().combine_chunks()
    labels = table.column("_label").to_numpy().astype(np.int64)
    shares = np.array([sizes.get(k, 0) / max(1, (labels == k).sum()) for k in (0, 1)])
    weights = shares[labels]
    texts = table.column("_text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    return Sample(texts, labels, weights / weights.mean() if len(weights) else weights)
