"""How evenly a cluster's OSDs share the work, from growing counters.

Counters only grow while a daemon runs and begin again at zero when it restarts. So their growth is added up
from snapshot to snapshot: the difference, or the later value alone if it is the smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OSD = ["test_id", "host", "osd_id"]
COUNTERS = {
    "reads": "osd.op_r",
    "writes": "osd.op_w",
    "latency_sum": "osd.op_latency.sum",
    "latency_count": "osd.op_latency.avgcount",
}


def counter_growth(value: Column, before: Column) -> Column:
    """Growth between two snapshots of a counter; null for its first snapshot."""
    return F.when(before.isNotNull(), F.when(value < before, value).otherwise(value - before))


def osd_load_balance(counters: DataFrame) -> DataFrame:
    """Per OSD: operations per second, mean latency, and its load relative to the mean of the run's OSDs.

    Snapshots become one row each before any window, so an OSD's window holds its snapshots and not all
    counters. A counter that is missing from a snapshot is compared with its last value before. Growth is
    null with fewer than two snapshots of a counter. Snapshots without a readable time count for nothing.
    """
    polls = counters.groupBy(*OSD, "ts").agg(*[F.max(F.when(F.col("counter") == c, F.col("value"))).alias(n) for n, c in COUNTERS.items()])
    polls = polls.withColumns({n: F.when(F.col("ts").isNotNull(), F.col(n)) for n in COUNTERS})
    earlier = Window.partitionBy(*OSD).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    grown = polls.select(*OSD, "ts", *[counter_growth(F.col(n), F.last(n, ignorenulls=True).over(earlier)).alias(n) for n in COUNTERS])
    seconds = (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6
    per_osd = grown.groupBy(*OSD).agg(F.count("ts").alias("snapshots"), seconds.alias("seconds"), *[F.sum(n).alias(n) for n in COUNTERS])

    def ratio(a: Column, b: Column) -> Column:
        return F.try_divide(a, F.when(b != 0, b))

    both = F.coalesce("reads", F.lit(0.0)) + F.coalesce("writes", F.lit(0.0))
    operations = F.when(F.col("reads").isNotNull() | F.col("writes").isNotNull(), both)
    rated = per_osd.select(
        *OSD, "snapshots", "seconds", "reads", "writes",
        ratio(operations, F.col("seconds")).alias("ops_per_s"),
        ratio(F.col("latency_sum"), F.col("latency_count")).alias("avg_latency_s"),
    )
    fair = F.avg("ops_per_s").over(Window.partitionBy("test_id"))
    return rated.withColumn("load_ratio", ratio(F.col("ops_per_s"), fair))
