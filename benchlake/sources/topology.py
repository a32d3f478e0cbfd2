"""Cluster topology: saved host maps and captured command output.

``host_map.json`` maps each host name to its services (``children``), network interfaces, CPU
facts and role list. Captured ``lscpu``, ``ip addr`` and ``ps`` output (``host_captures``) and
daemon metadata (``daemon_meta``) describe the same things for fleets without a saved map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlake.functions import strip_ws
from benchlake.sources import Hold, as_parsed, reject_rows
from benchlake.sources.archive import docs_named

_CHILD = T.StructType(
    [
        T.StructField("service_type", T.StringType()),
        T.StructField("service_id", T.StringType()),
        T.StructField("service_pid", T.StringType()),
    ]
)
# The JSON reader preserves key order for maps, which decides the host address.
HOST_RECORD = T.StructType(
    [
        T.StructField("children", T.ArrayType(_CHILD)),
        T.StructField("interfaces", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("host_type_list", T.StringType()),
    ]
)
DAEMON_ROLES = ("mds", "mon", "osd", "mgr")


def host_records(docs: DataFrame, hold: Hold = as_parsed) -> tuple[DataFrame, DataFrame]:
    """One row per (run, host key) of every valid ``host_map.json``; plus rejected files.

    A file is valid when it is a JSON object whose every value is an object. Of several valid files
    in a run the latest counts.
    """
    files = docs_named(docs, "host_map.json").select("test_id", "path", "modified", "content")
    v = F.try_parse_json("content")
    checked = files.select(
        "*",
        F.try_variant_get(v, "$", "map<string,variant>").alias("_m"),
        F.from_json("content", "map<string,string>").alias("_raw"),
    )
    all_objects = F.forall(
        F.map_values("_m"), lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))
    )
    valid = F.coalesce(F.col("_m").isNotNull() & all_objects & F.col("_raw").isNotNull(), F.lit(False))
    checked = hold(checked.select("test_id", "path", "modified", F.when(~valid, F.col("content")).alias("content"), F.when(valid, F.col("_raw")).alias("_raw"), valid.alias("valid")))
    latest = Window.partitionBy("test_id").orderBy(F.desc("modified"), F.desc("path"))
    newest = checked.filter("valid").withColumn("_n", F.row_number().over(latest)).filter("_n = 1")
    good = newest.select(
        "test_id", "path", "modified", F.explode("_raw").alias("host", "record")
    )
    rejects = reject_rows(checked.filter("not valid"), "hosts", "not_a_host_map", raw="content")
    return good, rejects


def hosts(records: DataFrame) -> DataFrame:
    """Hosts with roles, address, CPU facts, NUMA lists and interfaces."""
    rec = F.from_json("record", HOST_RECORD)
    cpu = F.try_variant_get(F.try_parse_json("record"), "$.cpu_info", "map<string,variant>")
    typed = records.select(
        "test_id",
        "host",
        rec.alias("r"),
        cpu.alias("cpu"),
    )
    interfaces = F.transform_keys(F.col("r.interfaces"), lambda k, v: F.regexp_replace(k, ":$", ""))
    cpu_info = F.transform_values(
        F.map_filter("cpu", lambda k, v: F.schema_of_variant(v) == "STRING"),
        lambda k, v: F.try_variant_get(v, "$", "string"),
    )
    numa = F.transform_values(
        F.map_filter("cpu", lambda k, v: F.schema_of_variant(v).startswith("ARRAY")),
        lambda k, v: F.try_variant_get(v, "$", "array<string>"),
    )
    with_maps = typed.select(
        "test_id",
        "host",
        F.col("r.host_type_list").alias("roles"),
        interfaces.alias("interfaces"),
        F.coalesce(cpu_info, F.create_map().cast("map<string,string>")).alias("cpu_info"),
        F.coalesce(numa, F.create_map().cast("map<string,array<string>>")).alias("numa"),
    )
    candidates = F.filter(
        F.map_entries("interfaces"), lambda e: (e["key"] != "lo") & (F.coalesce(F.size(e["value"]), F.lit(0)) > 0)
    )
    first_addr = F.get(F.get(candidates, 0)["value"], 0)
    return with_maps.select(
        "test_id",
        "host",
        F.coalesce(F.substring_index(first_addr, "/", 1), F.lit("UNKNOWN")).alias("ip"),
        "roles",
        strip_ws(F.col("cpu_info")["CPU(s)"]).try_cast("int").alias("cpu_count"),
        "cpu_info",
        "numa",
        F.coalesce("interfaces", F.create_map().cast("map<string,array<string>>")).alias("interfaces"),
    )


def host_services(records: DataFrame) -> DataFrame:
    """One row per child service of every host, with its position in the list."""
    rec = F.from_json("record", HOST_RECORD)
    return records.select("test_id", "host", F.posexplode(rec["children"]).alias("pos", "c")).select(
        "test_id",
        "host",
        F.col("pos").cast("int"),
        F.col("c.service_type").alias("service_type"),
        F.col("c.service_id").alias("service_id"),
        F.col("c.service_pid").alias("service_pid"),
    )


def host_cpu_facts(captures: DataFrame) -> DataFrame:
    """CPU facts per host from captured ``lscpu`` output."""
    lines = captures.filter(F.col("source") == "lscpu").distinct()
    kv = lines.filter(F.col("line").contains(":")).select(
        "test_id",
        "host",
        "line_no",
        F.trim(F.substring_index("line", ":", 1)).alias("key"),
        F.trim(F.expr("substr(line, instr(line, ':') + 1)")).alias("value"),
    )
    latest = kv.groupBy("test_id", "host", "key").agg(F.max_by("value", "line_no").alias("value"))
    is_numa = F.col("key").startswith("NUMA node") & F.col("key").endswith("CPU(s)")
    per_host = latest.groupBy("test_id", "host").agg(
        F.map_from_entries(
            F.collect_list(F.when(~is_numa & (F.col("key") != "Flags"), F.struct("key", "value")))
        ).alias("facts"),
        F.map_from_entries(
            F.collect_list(
                F.when(is_numa, F.struct("key", F.transform(F.split("value", ","), lambda x: F.trim(x)).alias("v")))
            )
        ).alias("numa"),
    )
    return per_host.select(
        "test_id",
        "host",
        F.col("facts")["CPU(s)"].try_cast("int").alias("cpu_count"),
        "facts",
        "numa",
    )


def host_interfaces(captures: DataFrame) -> DataFrame:
    """IPv4 addresses of every interface from captured ``ip addr`` output.

    An ``inet`` line belongs to the nearest interface line above it: a running maximum of the
    interface line numbers within one host's listing, which is one command's output and so small.
    """
    lines = captures.filter(F.col("source") == "ip_addr").distinct()
    iface = F.regexp_extract("line", r"^[0-9]+: ([^:]*)", 1)
    is_iface = F.col("line").rlike(r"^[0-9]+: ")
    tokens = F.split(strip_ws("line"), r"\s+")
    tagged = lines.select(
        "test_id",
        "host",
        "line_no",
        F.when(is_iface, iface).alias("iface"),
        F.when(~is_iface & (F.get(tokens, 0) == "inet"), F.get(tokens, 1)).alias("addr"),
    )
    w = Window.partitionBy("test_id", "host").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    owned = tagged.withColumn("owner", F.max(F.when(F.col("iface").isNotNull(), F.col("line_no"))).over(w))
    names = owned.filter(F.col("iface").isNotNull()).select(
        "test_id", "host", F.col("line_no").alias("owner"), F.col("iface").alias("interface")
    )
    addrs = owned.filter(F.col("addr").isNotNull() & F.col("owner").isNotNull()).select(
        "test_id", "host", "owner", "line_no", "addr"
    )
    joined = names.join(addrs, ["test_id", "host", "owner"], "left")
    grouped = joined.groupBy("test_id", "host", "interface").agg(
        F.array_sort(F.collect_list(F.when(F.col("addr").isNotNull(), F.struct("owner", "line_no", "addr")))).alias("a")
    )
    return grouped.select("test_id", "host", "interface", F.transform("a", lambda x: x["addr"]).alias("addresses"))


def daemon_services(daemon_meta: DataFrame, suites: DataFrame) -> DataFrame:
    """Service list of every run from daemon metadata plus the suite's client hosts."""
    daemons = (
        daemon_meta.filter(F.col("role").isin(*DAEMON_ROLES))
        .select(
            "test_id",
            F.col("hostname").alias("host"),
            F.col("role").alias("service_type"),
            F.coalesce("daemon_id", "name", F.lit("UNKNOWN")).alias("service_id"),
            "pos",
        )
        .groupBy("test_id", "host", "service_type", "service_id")
        .agg(F.min("pos").cast("int").alias("pos"))
        .select(
            "test_id", "host", "service_type", "service_id", F.lit(None).cast("string").alias("service_pid"), "pos"
        )
    )
    clients = (
        suites.select("test_id", F.explode("clients").alias("host"))
        .distinct()
        .select(
            "test_id",
            "host",
            F.lit("client").alias("service_type"),
            F.lit("-1").alias("service_id"),
            F.lit("-1").alias("service_pid"),
            F.lit(None).cast("int").alias("pos"),
        )
    )
    return daemons.unionByName(clients)


def service_pids(services: DataFrame, captures: DataFrame) -> DataFrame:
    """Process id of each daemon, found in the captured process list of its host.

    Each process line is reduced to the daemon types and ids it mentions, so the match is an
    equi-join on (run, host, type, id) rather than a comparison of every service with every line.
    """
    daemons = services.filter(F.col("service_type").isin("mon", "osd", "mgr", "mds"))
    ps = captures.filter((F.col("source") == "ps") & ~F.col("line").contains("grep")).distinct()
    mentions = ps.select(
        "test_id",
        "host",
        "line_no",
        F.get(F.split(strip_ws("line"), r"\s+"), 1).alias("pid"),
        F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(r"ceph-(mon|osd|mgr|mds)"), 1))).alias(
            "service_type"
        ),
        F.regexp_extract_all("line", F.lit(r"id (\S*) "), 1).alias("ids"),
    ).select("test_id", "host", "line_no", "pid", "service_type", F.explode(F.array_distinct("ids")).alias("service_id"))
    found = mentions.groupBy("test_id", "host", "service_type", "service_id").agg(
        F.min_by("pid", "line_no").alias("found_pid")
    )
    return daemons.join(found, ["test_id", "host", "service_type", "service_id"], "left").select(
        "test_id",
        "host",
        "pos",
        "service_type",
        "service_id",
        F.coalesce("found_pid", F.lit("-1")).alias("found_pid"),
    )
