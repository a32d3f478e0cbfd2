"""Verdicts over a run's or a cell's whole history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["benchmark", "workload", "stage", "operation", "op_size_kib"]


def performance_series(summaries: DataFrame, gateway: DataFrame) -> DataFrame:
    """One value per run of every benchmark cell (total IOPS) and gateway operation (mean throughput)."""
    none = F.lit(None).cast("string")
    cells = summaries.select(
        "benchmark", none.alias("workload"), none.alias("stage"), F.col("mode").alias("operation"), "op_size_kib",
        "test_id", F.col("total_iops").cast("double").alias("value"),
    )
    operations = gateway.select(
        F.lit("cosbench").alias("benchmark"), "workload", "stage", F.col("op_type").alias("operation"),
        F.lit(None).cast("double").alias("op_size_kib"), "test_id", F.col("throughput").alias("value"),
    )
    return cells.unionByName(operations).filter(F.col("value").isNotNull())


def performance_shifts(series: DataFrame) -> DataFrame:
    """The run from which each series moved to another level.

    A series is cut in two so that values deviate least from the mean of their part. With values taken
    relative to the mean of the whole, how much a cut explains follows from the sum before it alone, so
    running sums find the best cut in one pass. Of equally good cuts the earliest counts. A series that is
    constant up to rounding is cut after its first value and has no ``explained``.
    """
    whole, order = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES).orderBy("test_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = series.withColumns({"mean": F.avg("value").over(whole), "runs": F.count("value").over(whole)}).filter("runs > 1")
    rows = rows.withColumn("off", F.col("value") - F.col("mean"))
    rows = rows.select("*", F.row_number().over(order).alias("k"), F.sum("off").over(so_far).alias("sum"), F.lead("test_id").over(order).alias("next"))
    rest = F.col("runs") - F.col("k")
    cuts = rows.withColumns({
        "gain": F.when(rest > 0, F.col("sum") * F.col("sum") * F.col("runs") / (F.col("k") * rest)),
        "total": F.sum(F.col("off") * F.col("off")).over(whole),
        "spread": F.max("value").over(whole) - F.min("value").over(whole),
        "scale": F.max(F.abs("value")).over(whole),
    })
    cuts = cuts.withColumn("most", F.max("gain").over(whole)).filter("next is not null")
    flat = F.col("spread") <= 1e-9 * F.col("scale")
    best = F.when(flat, F.col("k") == 1).otherwise(F.col("gain") >= F.col("most") - F.col("total") / 1e9)
    before, after = F.col("mean") + F.col("sum") / F.col("k"), F.col("mean") - F.col("sum") / rest
    cut = F.struct(
        "runs", F.col("next").alias("shift_test_id"), before.alias("before_mean"), after.alias("after_mean"),
        F.try_divide(100 * (after - before), F.when(before != 0, before)).alias("delta_pct"),
        F.when(~flat, F.col("most") / F.col("total")).alias("explained"),
    )
    return cuts.filter(best).groupBy(*SERIES).agg(F.min_by(cut, "k").alias("cut")).select(*SERIES, "cut.*")


def run_scorecard(runs: DataFrame, gates: dict[str, DataFrame], counts: dict[str, DataFrame]) -> DataFrame:
    """Whether each run's results can be used, and what speaks against it.

    ``gates`` have ``passed`` per run; of ``counts``, each row counts for its run. A run without a gate's
    test isn't blocked by it. ``blockers`` follow the order of the columns.
    """
    facts = [df.select("test_id", F.col("passed").alias(name)) for name, df in gates.items()]
    facts += [df.groupBy("test_id").agg(F.count(F.lit(1)).alias(name)) for name, df in counts.items()]
    found = reduce(lambda a, b: a.join(b, "test_id", "left"), facts, runs.select("test_id").distinct()).fillna(0, list(counts))

    def blocks(name: str) -> Column:
        if name in gates:
            return ~F.coalesce(name, F.lit(True))
        return F.col(name) == 0 if name == "results" else F.col(name) > 0

    names = [F.when(blocks(name), name.split("_")[0]) for name in (*gates, *counts)]
    return found.select("test_id", *gates, *counts, F.array_compact(F.array(*names)).alias("blockers"))
