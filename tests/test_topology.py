"""Services, addresses, process ids and OSDs of hosts, on small made-up runs."""

from __future__ import annotations

import datetime as dt
import os
from benchlake.sources import topology as source

SUITE = """cluster:
  clients: [c1.lab, c2.lab, c1.lab]
  osds: [h1.lab]
  iterations: 1
benchmarks:
  librbdfio: {}
"""


CAPTURES = "test_id string, host string, source string, line_no int, line string"
SERVICES = "test_id string, host string, pos int, service_type string, service_id string, service_pid string"


def captured(spark, source, lines, host="h1"):
    """A made-up listing, with its first line shipped twice."""
    rows = [("r", host, source, n, line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows + rows[:1], CAPTURES)


def test_addresses_belong_to_the_interface_above_them(spark):
    listing = ["1: lo: <UP>", "    inet 127.0.0.1/8 scope host lo", "2: eth0: <UP>", "    link/ether 00:00", "    inet 10.0.0.9/24 brd 10.0.0.255",
               "    inet6 fe80::1/64", "    inet 10.0.0.1/24 secondary", "3: eth1: <DOWN>"]
    stray = captured(spark, "ip_addr", ["    inet 10.9.9.9/8", "1: lo: <UP>"], "h2")
    other = captured(spark, "ps", ["9: not: a listing of interfaces"])
    got = source.host_interfaces(captured(spark, "ip_addr", listing).union(stray).union(other)).collect()
    assert {(r.host, r.interface): r.addresses for r in got} == {
        ("h1", "lo"): ["127.0.0.1/8"], ("h1", "eth0"): ["10.0.0.9/24", "10.0.0.1/24"], ("h1", "eth1"): [], ("h2", "lo"): []}


def test_daemons_get_the_first_process_of_their_kind_and_id(spark):
    listing = ["root 7 0.0 grep ceph-osd --id 1 -f", "ceph 41 9.0 /usr/bin/ceph-osd -f --id 1 --setuser ceph", "ceph 42 9.0 /usr/bin/ceph-osd -f --id 1 --setuser ceph",
               "ceph 50 1.0 /usr/bin/ceph-mon -f --id 2 --setuser ceph", "ceph 60 1.0 /usr/bin/ceph-osd -f --id 11 --setuser ceph"]
    wanted = [("osd", "1"), ("osd", "2"), ("osd", "11"), ("mon", "2"), ("client", "-1")]
    services = spark.createDataFrame([("r", "h1", k, kind, i, None) for k, (kind, i) in enumerate(wanted)] + [("r", "h2", 0, "osd", "1", None)], SERVICES)
    got = source.service_pids(services, captured(spark, "ps", listing)).collect()
    assert {(r.host, r.service_type, r.service_id): r.found_pid for r in got} == {
        ("h1", "osd", "1"): "41", ("h1", "osd", "2"): "-1", ("h1", "osd", "11"): "60", ("h1", "mon", "2"): "50", ("h2", "osd", "1"): "-1"}
