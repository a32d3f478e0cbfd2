"""benchlake: storage-benchmark archives as Spark tables.

The package reads archives of load-generator output (fio, rados bench, COSBench), host telemetry and
cluster topology into typed DataFrames, summarises throughput across iterations, compares runs and
loads records idempotently under content ids. Everything is expressed with the DataFrame API so one
job can process any number of archives on a cluster.

Layout:
    functions  column expressions shared by every reader and operator
    sources    readers that turn raw archive tables into typed records plus rejects
    operators  DataFrame -> DataFrame transformations (summaries, comparisons, topology, loading)
    plans      end-to-end jobs that take a folder of input tables and return a result DataFrame
    streaming  Structured Streaming versions of the loaders
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
