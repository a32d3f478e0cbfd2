"""Run-to-run comparison of total IOPS.

A comparison pairs the summary rows of two runs that share a (benchmark, mode, size) cell and
reports the percent change of total IOPS, graded PASS, WARN or FAILED. All variants are equi-joins
on the cell key; none uses a cartesian product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchlake.functions import clean_number, grade_delta, pct_change
from benchlake.operators.summaries import RADOS_PHASE_MODES

CELL = ["benchmark", "mode", "op_size_kib"]
RUNS_IN_BLOCK = 1000
COMPARISON_COLUMNS = ["test1", "test2", "benchmark", "mode", "op_size_kib", "ts", "delta_pct", "grade"]


def _sides(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = summaries.filter(F.col("total_iops").isNotNull())
    latest = rows.groupBy("test_id").agg(F.max("ts").alias("base_ts"))
    a = rows.join(latest, "test_id").select(
        F.col("test_id").alias("test1"), *[F.col(c).alias("a_" + c) for c in CELL], F.col("total_iops").alias("a_iops"), "base_ts"
    )
    b = rows.select(F.col("test_id").alias("test2"), *[F.col(c).alias("b_" + c) for c in CELL], F.col("total_iops").alias("b_iops"))
    return a, b


def _compare(a: DataFrame, b: DataFrame, extra=None, warn: float = -5.0, fail: float = -10.0) -> DataFrame:
    cond = [a["a_" + c].eqNullSafe(b["b_" + c]) for c in CELL]
    if extra is not None:
        cond.append(extra)
    joined = a.join(b, cond)
    delta = pct_change("a_iops", "b_iops")
    return joined.select(
        "test1",
        "test2",
        *[F.col("a_" + c).alias(c) for c in CELL],
        F.col("base_ts").alias("ts"),
        delta.alias("delta_pct"),
        grade_delta(delta, warn, fail).alias("grade"),
    )


def compare_runs(summaries: DataFrame, test1: str, test2: str, warn: float = -5.0, fail: float = -10.0) -> DataFrame:
    """Percent change from ``test1`` to ``test2`` per shared cell, with its grade."""
    a, b = _sides(summaries)
    a = a.filter(F.col("test1") == test1)
    b = b.filter(F.col("test2") == test2)
    return _compare(a, b, warn=warn, fail=fail)


def compare_all_runs(
    summaries: DataFrame, runs: list[str] | None = None, warn: float = -5.0, fail: float = -10.0
) -> DataFrame:
    """Percent change for every ordered pair of distinct runs sharing a cell.

    The output grows with the square of the number of runs per cell; ``runs`` restricts the
    comparison to a chosen set. There are only a few dozen cells, so a cell's runs are dealt into
    blocks and every pair of blocks is a join key of its own: each summary row is sent once per block
    of the other side, and no task meets all runs of a cell.
    """
    a, b = _sides(summaries)
    if runs is not None:
        a = a.filter(F.col("test1").isin(*runs))
        b = b.filter(F.col("test2").isin(*runs))
    most = a.groupBy(*["a_" + c for c in CELL]).count().agg(F.max("count")).first()[0] or 0
    blocks = -(-most // RUNS_IN_BLOCK) or 1
    a, b = in_block_pairs(a, "test1", b, "test2", blocks)
    extra = (a["_row"] == b["_row"]) & (a["_column"] == b["_column"]) & (a["test1"] != b["test2"])
    return _compare(a, b, extra=extra, warn=warn, fail=fail)


def in_block_pairs(a: DataFrame, a_id: str, b: DataFrame, b_id: str, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with the block pairs (``_row``, ``_column``) in which each row meets the other side's blocks."""

    def block(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (
        a.withColumn("_row", block(a_id)).withColumn("_column", every),
        b.withColumn("_column", block(b_id)).withColumn("_row", every),
    )


def average_delta(comparisons: DataFrame) -> DataFrame:
    """Per ordered run pair: mean of the rounded deltas (exact decimal mean) and the worst grade."""
    exact = F.col("delta_pct").cast("decimal(20,3)")
    rank = F.when(F.col("grade") == "FAILED", 3).when(F.col("grade") == "WARN", 2).when(F.col("grade") == "PASS", 1)
    g = comparisons.groupBy("test1", "test2").agg(
        F.count("delta_pct").alias("n_deltas"),
        F.avg(exact).alias("avg_exact"),
        F.max(rank).alias("worst"),
    )
    return g.select(
        "test1",
        "test2",
        "n_deltas",
        F.round("avg_exact", 3).cast("double").alias("avg_delta_pct"),
        F.when(F.col("worst") == 3, "FAILED").when(F.col("worst") == 2, "WARN").when(F.col("worst") == 1, "PASS").alias(
            "worst_grade"
        ),
    )


def run_vs_previous(summaries: DataFrame, warn: float = -5.0, fail: float = -10.0) -> DataFrame:
    """Each run against the run of the same benchmark that started just before it.

    Run starts are aggregated to one row per (benchmark, run) first. A run looks for its predecessor
    among the runs of its day, then in the last run of an earlier day, so no task sees all runs.
    """
    starts = summaries.groupBy("benchmark", "test_id").agg(F.unix_micros(F.min("ts")).alias("start_us"))
    starts = starts.filter(F.col("start_us").isNotNull())
    starts = starts.withColumn("day", F.floor(F.col("start_us") / 86_400_000_000))
    run = F.struct("start_us", "test_id")
    same_day = Window.partitionBy("benchmark", "day").orderBy("start_us").rangeBetween(Window.unboundedPreceding, -1)
    days = starts.groupBy("benchmark", "day").agg(F.max(run).alias("last"))
    earlier = days.select(
        "benchmark", "day", F.lag("last").over(Window.partitionBy("benchmark").orderBy("day")).alias("earlier")
    )
    prev = starts.withColumn("p", F.max(run).over(same_day)).join(earlier, ["benchmark", "day"])
    prev = prev.withColumn("p", F.coalesce("p", "earlier")).filter(F.col("p").isNotNull()).select(
        "benchmark", "test_id", F.col("p.test_id").alias("prev_test_id")
    )
    rows = summaries.filter(F.col("total_iops").isNotNull())
    cur = rows.select("benchmark", "test_id", "mode", "op_size_kib", F.col("total_iops").alias("iops"))
    old = rows.select(
        "benchmark",
        F.col("test_id").alias("prev_test_id"),
        F.col("mode").alias("p_mode"),
        F.col("op_size_kib").alias("p_size"),
        F.col("total_iops").alias("prev_iops"),
    )
    paired = cur.join(prev, ["benchmark", "test_id"])
    joined = paired.join(
        old,
        [
            paired["benchmark"] == old["benchmark"],
            paired["prev_test_id"] == old["prev_test_id"],
            paired["mode"].eqNullSafe(old["p_mode"]),
            paired["op_size_kib"].eqNullSafe(old["p_size"]),
        ],
    )
    delta = pct_change("prev_iops", "iops")
    return joined.select(
        paired["benchmark"],
        "test_id",
        paired["prev_test_id"],
        "mode",
        "op_size_kib",
        "prev_iops",
        "iops",
        delta.alias("delta_pct"),
        grade_delta(delta, warn, fail).alias("grade"),
    )


def noisy_cells(summaries: DataFrame, limit: float = 10.0) -> DataFrame:
    """Summary cells whose CV exceeds ``limit``, with the excess."""
    return summaries.filter(F.col("cv_pct") > F.lit(limit)).select(
        "test_id",
        "benchmark",
        "mode",
        "op_size_kib",
        "iterations",
        "total_iops",
        "cv_pct",
        (F.col("cv_pct") - F.lit(limit)).alias("excess"),
    )


GATEWAY_CELL = ["workload", "stage", "op_type"]


def gateway_results(stages: DataFrame) -> DataFrame:
    """Mean throughput and success ratio of each run per workload, stage and operation.

    ``stages`` are the rows of stage reports. Workloads are known by their name alone, as the number in
    front of it counts on from run to run.
    """
    name = F.regexp_replace("workload", r"^w[0-9]+-", "").alias("workload")
    cells = [clean_number(F.col("fields")[c]).alias(n) for n, c in (("throughput", "Throughput"), ("succ_ratio", "Succ-Ratio"))]
    rows = stages.select("test_id", name, "stage", "op_type", *cells)
    return rows.groupBy("test_id", *GATEWAY_CELL).agg(F.avg("throughput").alias("throughput"), F.avg("succ_ratio").alias("succ_ratio"))


def compare_gateway_runs(results: DataFrame, test1: str, test2: str) -> DataFrame:
    """Percent change and grade of both measures from ``test1`` to ``test2``, for what both runs have."""
    measures = ["throughput", "succ_ratio"]
    a = results.filter(F.col("test_id") == test1).select(*GATEWAY_CELL, *[F.col(m).alias("a_" + m) for m in measures])
    b = results.filter(F.col("test_id") == test2).select(*[F.col(c).alias("b_" + c) for c in GATEWAY_CELL], *measures)
    joined = a.join(b, [a[c].eqNullSafe(b["b_" + c]) for c in GATEWAY_CELL])
    changes = []
    for m in measures:
        delta = pct_change("a_" + m, m)
        changes += [delta.alias(f"{m}_delta_pct"), grade_delta(delta).alias(f"{m}_grade")]
    return joined.select(F.lit(test1).alias("test1"), F.lit(test2).alias("test2"), *GATEWAY_CELL, *changes)


def run_settings(cells: DataFrame, routed: DataFrame) -> DataFrame:
    """Per run, benchmark, mode and size: every setting of the cells with the texts it has there, in order.

    A rados cell counts for the mode of each phase it ran. Which benchmark, iteration and size a cell is
    for says nothing about its settings, and ``120S`` is the same time as ``120``.
    """
    mode_of = F.create_map(*[F.lit(x) for pair in RADOS_PHASE_MODES.items() for x in pair])
    modes = F.when(F.col("benchmark") == "radosbench", F.transform("phases", lambda p: mode_of[p])).otherwise(F.array("mode"))
    keyed = routed.select("test_id", "cell_dir", "benchmark", "op_size_kib", F.explode(modes).alias("mode"))
    settings = keyed.join(cells.select("test_id", "cell_dir", "config"), ["test_id", "cell_dir"])
    named = settings.select("test_id", *CELL, F.explode("config").alias("name", "value")).filter(
        F.col("value").isNotNull() & ~F.col("name").isin("benchmark", "iteration", "op_size")
    )
    value = F.when(F.col("name") == "time", F.regexp_replace("value", "S$", "")).otherwise(F.col("value"))
    each = named.groupBy("test_id", *CELL, "name").agg(F.sort_array(F.collect_set(value)).alias("texts"))
    return each.groupBy("test_id", *CELL).agg(F.map_from_entries(F.collect_list(F.struct("name", "texts"))).alias("settings"))


def run_hardware(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Per run, its number of different OSDs and client hosts, and the CPUs of all its hosts."""
    kind = F.col("service_type")
    running = services.groupBy("test_id").agg(
        F.count_distinct(F.when(kind == "osd", F.col("service_id"))).alias("osds"),
        F.count_distinct(F.when(kind == "client", F.col("host"))).alias("clients"),
    )
    cpus = hosts.groupBy("test_id").agg(F.sum("cpu_count").alias("cpus"))
    return running.join(cpus, "test_id", "full")


def regression_suspects(changes: DataFrame, settings: DataFrame, hardware: DataFrame) -> DataFrame:
    """To each change against the previous run, the settings that changed with it and both runs' hardware.

    ``changes`` comes from :func:`run_vs_previous`. A setting has changed if its texts aren't the same in
    both runs; one that a run lacks has none. Within a run and mode, rows come by ascending size.
    """
    found = changes
    for run, ending in (("test_id", "_now"), ("prev_test_id", "_before")):
        side = settings.select(*[F.col(c).alias(c + ending) for c in ("test_id", *CELL, "settings")])
        same = [found[run] == side["test_id" + ending]] + [found[c].eqNullSafe(side[c + ending]) for c in CELL]
        found = found.join(side, same, "left").drop(*[c + ending for c in ("test_id", *CELL)])
        facts = hardware.select(F.col("test_id").alias(run), *[F.coalesce(c, F.lit(0)).cast("long").alias(c + ending) for c in ("osds", "cpus")])
        found = found.join(facts, run, "left").fillna(0, ["osds" + ending, "cpus" + ending])
    now, before = (F.coalesce(c, F.create_map().cast("map<string,array<string>>")) for c in ("settings_now", "settings_before"))
    names = F.array_sort(F.array_union(F.map_keys(now), F.map_keys(before)))
    changed = F.filter(names, lambda n: ~now[n].eqNullSafe(before[n]))
    return found.select(
        "benchmark", "test_id", "prev_test_id", "mode", "op_size_kib", "delta_pct", "grade", changed.alias("changed"),
        F.col("osds_before").alias("prev_osds"), F.col("osds_now").alias("osds"),
        F.col("cpus_before").alias("prev_cpus"), F.col("cpus_now").alias("cpus"),
    ).orderBy("benchmark", "test_id", "mode", "op_size_kib")
