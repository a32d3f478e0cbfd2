"""Continuous create-only loading of the record feed.

Records land as Parquet files in a folder, in arrival order. Each micro-batch goes through the
same create-only load as the batch loader: per id the record of the lowest batch is kept, ids the
target already holds are skipped, and outcomes are taken before the append. Because the skip is
against the stored target, a micro-batch that is replayed after a failure, a restart from the
checkpoint or a replay of the whole source adds nothing. Late records (older ``ts`` than records
already loaded) are loaded like any other; nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from benchlake.operators import loading as L


def record_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The record feed as a stream: files of ``landing`` in the order they arrived."""
    return (
        spark.readStream.schema(L.RECORD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
        .select(*L.RECORD_COLUMNS)
    )


def _loader(target: str, failures: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        outcomes = L.append_new(spark, batch, target)
        report = L.load_report(outcomes).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
        # A replayed batch writes its counts again under the same batch_id; readers take the first load's.
        report.write.mode("append").parquet(failures)

    return load


def start_ingest(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start loading ``stream`` into ``target``; progress is kept in ``checkpoint``.

    Per-batch counts of created, duplicate and failed records go to ``<target>_batches``.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _loader(target, target.rstrip("/") + "_batches")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_reports(spark: SparkSession, target: str) -> DataFrame:
    """Per-batch load counts of a streaming ingest, one row per batch id.

    Of a batch that was run again, the load that created the most records counts: the other found them stored.
    """
    reports = spark.read.parquet(target.rstrip("/") + "_batches")
    counts = F.struct("created", "rows", "duplicates", "failed")
    return reports.groupBy("batch_id").agg(F.max(counts).alias("c")).select("batch_id", "c.rows", "c.created", "c.duplicates", "c.failed")
