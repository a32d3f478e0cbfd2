"""Loading jobs: create-only appends, load reports, dataset folders, bulk exports and ingests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.operators import envelope as E
from benchlake.operators import loading as L
from benchlake.operators.envelope import context_last, with_context, with_id
from benchlake.plans.context import Archive
from benchlake.plans.cosbench import CosArchive
from benchlake.sources import REJECT_COLUMNS, snapshots, topology
from benchlake.sources.tables import DataFolder
from benchlake.workspace import read_back, reliable_checkpoint, run_folder


def _records(spark: SparkSession, root: str) -> DataFrame:
    return DataFolder(spark, root).bulk_records.select(*L.RECORD_COLUMNS)


def append_new_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create-only load of the record feed into ``target``; returns the target afterwards."""
    target = target or run_folder(spark, "records")
    L.append_new(spark, _records(spark, root), target)
    return L.read_target(spark, target)


def load_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Created, duplicate and failed counts of loading the feed into an empty target, then again."""
    target = target or run_folder(spark, "records")
    records = _records(spark, root)
    passes = []
    for pass_no in (1, 2):
        outcomes = L.append_new(spark, records, target)
        passes.append(L.load_report(outcomes).select(F.lit(pass_no).alias("pass_no"), "*"))
    return reduce(DataFrame.unionByName, passes)


def write_by_dataset(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store each valid record once in ``dataset=<d>/test_id=<t>`` folders and read them back."""
    output = output or run_folder(spark, "by_dataset")
    L.write_by_dataset(L.first_per_id(_records(spark, root)), output)
    return L.read_by_dataset(spark, output)


def export_bulk_ndjson(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write create-action and source line pairs of each valid record; return the pairs."""
    output = output or run_folder(spark, "bulk_ndjson")
    pairs = reliable_checkpoint(L.bulk_pairs(L.first_per_id(_records(spark, root))))
    L.export_bulk_ndjson(pairs, output)
    return pairs


def cbt_tables(spark: SparkSession, root: str, context: bool = True) -> dict[str, DataFrame]:
    """Every record kind of block and object benchmark archives, each named for the job that returns it.

    With ``context``, results, samples and telemetry carry the settings of their cell and the roles of
    their host.
    """
    a = Archive(spark, root)
    no_time = F.lit(None).cast("timestamp")
    # A telemetry file has many values, so its context is looked up once, before its lines are split.
    about = partial(with_context, cells=a.cells, hosts=a.hosts)
    telemetry, cpu = a.telemetry_about(about) if context else (a.telemetry_and_rejects[0], a.process_cpu_and_rejects[0])
    space = snapshots.space_stability(snapshots.space_samples(a.docs)[0], a.docs)
    tables = {
        "suite_configs": a.suites,
        "cell_configs": a.cells.withColumnRenamed("modified", "ts"),
        "fio_jobs": a.fio_jobs,
        "fio_samples": a.fio_samples.drop("path"),
        "rados_results": a.rados_results,
        "rados_samples": a.rados_samples,
        "telemetry_metrics": context_last(telemetry),
        "process_cpu": context_last(cpu),
        "all_summaries": a.summaries,
        "hosts": a.hosts.withColumn("ts", no_time),
        "host_services": a.host_services.withColumn("ts", no_time),
        "host_cpu_facts": topology.host_cpu_facts(a.raw.host_captures).withColumn("ts", no_time),
        "host_interfaces": topology.host_interfaces(a.raw.host_captures).withColumn("ts", no_time),
        "daemon_services": topology.daemon_services(a.raw.daemon_meta, a.suites).withColumn("ts", no_time),
        "perf_dump_counters": a.perf_counters_and_rejects[0],
        "health_verdicts": snapshots.health_verdicts(a.raw.health_snapshots),
        "space_per_object": snapshots.space_per_object(a.raw.space_passes).withColumn("ts", no_time),
        "space_stability": space.withColumnRenamed("measured_at", "ts"),
    }
    tables = {name: with_id(df, name) for name, df in tables.items()}
    measured = ("fio_jobs", "fio_samples", "rados_results", "rados_samples")
    return tables | {name: about(tables[name]) for name in measured if context}


def cos_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every record kind of object-gateway archives, each named for the job that returns it."""
    c = CosArchive(spark, root)
    tables = {"cos_runs": c.runs, "cos_stages": c.stages, "cos_metrics": c.metrics}
    return {name: with_id(df, name) for name, df in tables.items()}


def all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every record kind of every run in the common envelope, as one feed."""
    return E.all_documents({**cbt_tables(spark, root), **cos_tables(spark, root)})


def feed_inventory(spark: SparkSession, root: str) -> DataFrame:
    """How many records of every kind does each run add to the complete feed, and of what time?"""
    return E.feed_inventory(E.all_documents({**cbt_tables(spark, root, context=False), **cos_tables(spark, root)}))


def all_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every time-series sample of all runs, with its cell's settings and its host's roles and address."""
    a = Archive(spark, root)
    facts = partial(E.with_facts, cells=a.cells, hosts=a.hosts)
    telemetry, cpu = a.telemetry_about(facts)
    return E.all_samples(facts(a.fio_samples), facts(a.rados_samples), telemetry, cpu)


def all_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected files, lines and records of every reader, in one layout."""
    a = Archive(spark, root)
    c = CosArchive(spark, root)
    parts = [
        a.suites_and_rejects[1],
        a.cells_and_rejects[1],
        a.fio_jobs_and_rejects[1],
        a.fio_samples_and_rejects[1],
        a.rados_results_and_rejects[1],
        a.rados_samples_and_rejects[1],
        a.host_records_and_rejects[1],
        a.telemetry_and_rejects[1],
        a.process_cpu_and_rejects[1],
        a.perf_counters_and_rejects[1],
        snapshots.space_samples(a.docs)[1],
        c.run_rejects,
        c.def_rejects,
        c.metrics_and_rejects[1],
    ]
    bad_records = L.reject_records(_records(spark, root))
    return reduce(DataFrame.unionByName, [p.select(*REJECT_COLUMNS) for p in parts + [bad_records]])


def quarantine_rejects(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Collect every reject of all ingests into one stored table, partitioned by dataset."""
    output = output or run_folder(spark, "rejects")
    rejects = all_rejects(spark, root)
    rejects.write.mode("errorifexists").partitionBy("dataset").parquet(output)
    return read_back(rejects, output)


def _ingest(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    docs = E.all_documents(tables).select(
        "doc_id", "dataset", "test_id", "ts", F.lit(0).alias("batch_no"), "source_json"
    )
    outcomes = L.append_new(spark, docs, target)
    return L.load_report_by_dataset(outcomes)


def ingest_cbt_archive(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole ingest of block and object benchmark archives into a create-only record table.

    Returns the load report per dataset; a second ingest of the same archives creates nothing.
    """
    target = target or run_folder(spark, "cbt_records")
    return _ingest(spark, cbt_tables(spark, root), target)


def ingest_cosbench_archive(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole ingest of object-gateway archives: runs, stages and stage samples, loaded once."""
    target = target or run_folder(spark, "cos_records")
    return _ingest(spark, cos_tables(spark, root), target)
