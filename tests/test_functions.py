"""Column helpers on small hand-made rows, including odd ones (nulls, zero, quoted and suffixed numbers)."""

from __future__ import annotations

from pyspark.sql import functions as F

from benchlake.functions import (
    content_id,
    cv_pct,
    decimal_or_null,
    decimals_or_null,
    duration_seconds,
    grade_delta,
    pct_change,
    series_label,
    split_csv,
    to_kib,
)


def test_percent_change_and_grades(spark):
    rows = [(100.0, 96.0), (100.0, 95.0), (100.0, 90.0), (100.0, 89.999), (0.0, 5.0), (None, 1.0), (3.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = df.select(pct_change("a", "b").alias("d")).select("d", grade_delta("d").alias("g")).collect()
    assert [(r.d, r.g) for r in got] == [
        (-4.0, "PASS"), (-5.0, "WARN"), (-10.0, "WARN"), (-10.001, "FAILED"), (None, None), (None, None), (0.0, "PASS"),
    ]


def test_cv_rounds_half_up_and_nulls_zero_mean(spark):
    df = spark.createDataFrame([(0.0625, 100.0), (1.0, 0.0), (None, 3.0)], "sd double, mean double")
    assert [r.cv for r in df.select(cv_pct("sd", "mean").alias("cv")).collect()] == [0.063, None, None]


def test_sizes_and_durations_in_every_written_form(spark):
    df = spark.createDataFrame([("4096",), ('"4096"',), ("4096B",), ("512",), ("abc",), (None,)], "s string")
    assert [r.k for r in df.select(to_kib("s").alias("k")).collect()] == [4.0, 4.0, 4.0, 0.5, None, None]
    t = spark.createDataFrame([("120",), ("120S",), ("x",)], "t string")
    assert [r.s for r in t.select(duration_seconds("t").alias("s")).collect()] == [120, 120, None]


def test_series_labels_continue_after_z(spark):
    df = spark.createDataFrame([(i,) for i in (1, 2, 26, 27, 28, 52, 53, 702, 703)], "p int")
    got = [r.s for r in df.select(series_label("p").alias("s")).collect()]
    assert got == ["A", "B", "Z", "AA", "AB", "AZ", "BA", "ZZ", "AAA"]


def test_content_id_depends_only_on_content(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", None, 1), ("b", 1, None)]
    df = spark.createDataFrame(rows, "x string, y int, z int").repartition(3)
    ids = {tuple(r[:3]): r.id for r in df.select("x", "y", "z", content_id("x", "y", "z").alias("id")).collect()}
    assert len(set(ids.values())) == 3
    assert all(len(i) == 32 and int(i, 16) >= 0 for i in ids.values())


def test_csv_split_honours_quotes_and_carriage_returns(spark):
    df = spark.createDataFrame([('"ts","a,b",c\r',), ("1,2,,x\r",)], "line string")
    got = [r.c for r in df.select(split_csv("line", quoted=True).alias("c")).collect()]
    assert got == [["ts", "a,b", "c"], ["1", "2", "", "x"]]
    assert df.select(F.size(split_csv("line")).alias("n")).first().n == 4


def test_cells_read_at_once_equal_cells_read_one_by_one(spark):
    lines = ["1,-2.5,+.5,3.,1e5", "1,,2", ".,-,+,e,1e,1-2,1.2.3", "NaN,1d,2f,Infinity,0x1p3", " 1,2 ,\t3", "1,2\r", "", "1e999,-0", None]
    df = spark.createDataFrame([(line,) for line in lines], "line string").select("line", split_csv("line").alias("cells"))
    got = df.select(decimals_or_null("cells", "line").alias("all"), F.transform("cells", decimal_or_null).alias("each")).collect()
    assert [r.all for r in got] == [r.each for r in got]
    assert got[0].all == [1.0, -2.5, 0.5, 3.0, 100000.0] and got[3].all == [None] * 5
