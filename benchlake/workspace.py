"""Where jobs write tables: a folder on the cluster's shared file system.

Jobs that store results (summaries, rejects, loaded records, exports) write under the folder that
the cluster names in ``spark.checkpoint.dir``, the same folder Spark uses for reliable
checkpoints. Every run writes into a fresh sub-folder, so concurrent or repeated runs never touch
each other's output. Results are never deleted; tables that a job stores only for its own further steps
can be, once its result is used (:func:`without_leftovers`).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also makes it Spark's checkpoint dir."""
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
            "(for example an HDFS or object-store path)"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/benchlake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read rows that were stored at ``path`` with the columns and types they had.

    An empty table reads back as one, and a run id such as ``007`` in a folder's name stays text.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


_leftovers: ContextVar[list[str] | None] = ContextVar("leftovers", default=None)


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that jobs in this block have stored, when the block ends.

    Jobs return lazy rows that still read these tables, so write or collect them inside the block.
    """
    made: list[str] = []
    token = _leftovers.set(made)
    try:
        yield
    finally:
        _leftovers.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a new shared folder, so that several later steps compute it only once."""
    path = run_folder(df.sparkSession, job)
    made = _leftovers.get()
    if made is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return read_back(df, path)


def set_rejects_aside(parts: tuple[DataFrame, DataFrame], job: str, output: str | None = None) -> DataFrame:
    """Store the second part of a reader's ``(rows, rejects)`` and return the first.

    Rejects go to ``output``, a folder that must not exist yet, or to a new shared folder of the job.
    """
    rows, rejects = parts
    rejects.write.mode("errorifexists").parquet(output or run_folder(rejects.sparkSession, f"{job}_rejects"))
    return rows


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a cache, the result survives the loss of executors, and unlike a local checkpoint it
    does not live on executor disks.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
