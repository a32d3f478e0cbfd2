"""Continuous intake of OSD counter snapshots.

Snapshot files land in a folder as they are saved; each micro-batch is flattened with the same
expressions as the batch reader and appended to the counter table. The intake is stateless: the
sink skips counter rows whose key the table already holds, so a file listed twice, a replayed
batch or a restart from the checkpoint leaves the table as if every file had been read once. The
table is partitioned by run, and each micro-batch reads back only the runs it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from benchlake.sources.snapshots import perf_dump_counters
from benchlake.streaming import stop_between_batches
from benchlake.workspace import reliable_checkpoint

SNAPSHOT_FILE_SCHEMA = "path string, test_id string, modified timestamp, content string"
COUNTER_SCHEMA = "test_id string, ts timestamp, host string, osd_id int, counter string, value double"
COUNTER_KEY = ["test_id", "ts", "host", "osd_id", "counter"]


def snapshot_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Saved snapshots as a stream, oldest files first."""
    return (
        spark.readStream.schema(SNAPSHOT_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def read_counters(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(COUNTER_SCHEMA).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], COUNTER_SCHEMA)


def _sink(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counters, _ = perf_dump_counters(batch)
        counters = reliable_checkpoint(counters.dropDuplicates(COUNTER_KEY))
        # The stored table is partitioned by run, so a micro-batch is checked only against the
        # runs it holds (a handful of ids), not against everything stored so far.
        runs = [r["test_id"] for r in counters.select("test_id").distinct().collect()]
        if not runs:
            return
        existing = read_counters(spark, target).filter(F.col("test_id").isin(*runs)).select(*COUNTER_KEY)
        fresh = counters.join(existing, [counters[k].eqNullSafe(existing[k]) for k in COUNTER_KEY], "left_anti")
        fresh.write.mode("append").partitionBy("test_id").parquet(target)

    return write


def start_perf_intake(
    stream: DataFrame, target: str, checkpoint: str, processing_time: str = "5 seconds", available_now: bool = False
) -> StreamingQuery:
    """Start flattening snapshots into ``target`` at a fixed period; progress in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_sink(target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let ``query`` run for ``seconds`` (or until it ends), then stop it at the next batch boundary."""
    query.awaitTermination(seconds)
    stop_between_batches(query)


def counters_of(spark: SparkSession, target: str) -> DataFrame:
    return read_counters(spark, target).select(*[F.col(c) for c in ("test_id", "ts", "host", "osd_id", "counter", "value")])
