"""Column helpers on small frames built here."""

import datetime as dt

from pyspark.sql import functions as F

from slatework.functions import columns as C


def test_counts_held_as_text(spark):
    texts = [" 12 ", "-3", "", "  ", "12\n", "1.5", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(C.parse_count("s").alias("n"), C.is_readable_count("s").alias("ok")).collect()
    assert [r.n for r in got] == [12, -3, 0, 0, None, None, None, None]
    assert [r.ok for r in got] == [True] * 4 + [False] * 3 + [True]


def test_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 7), dt.datetime(2021, 1, 7, 23, 30, tzinfo=dt.timezone.utc))],
        "d date, ts timestamp")
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        # The UTC calendar date must not follow the session time zone.
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(C.week_start("d").alias("w"), C.month_start("d").alias("m"),
                      C.utc_date("ts").alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert (r.w, r.m, r.u) == (dt.date(2021, 1, 4), dt.date(2021, 1, 1), dt.date(2021, 1, 7))


def test_recode_and_bands(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,), ("Yes",)], "v string")
    got = [r[0] for r in df.select(C.recode("v", {"Y": "Yes", "N": "No"})).collect()]
    assert got == ["Yes", "No", "y", None, "Yes"]
    nums = spark.createDataFrame([(1,), (None,), (7,)], "x int")
    band = C.bucket_label(F.col("x"), [(F.col("x") < 5, "low")], "high")
    assert [r[0] for r in nums.select(band).collect()] == ["low", "high", "high"]


def test_readable_counts(spark):
    df = spark.createDataFrame([(" 3 ",), ("",), ("x1",), (None,), ("-0",)], "v string")
    assert [r[0] for r in df.select(C.is_readable_count("v")).collect()] == [
        True, True, False, True, True]
