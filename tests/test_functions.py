import datetime as dt

from pyspark.sql import functions as F

from costcube.functions.calendar import calendar_columns
from costcube.functions.keys import fold, meter_key, resource_group_key, resource_name, tag_key


def test_key_vectors(spark):
    df = spark.createDataFrame([("storage", "blob", "lrs data stored", "rg-web")], "c string, s string, n string, g string")
    row = df.select(
        meter_key("c", "s", "n").alias("m"),
        resource_group_key(F.lit(1), F.lit(10), F.lit("aaaaaaaa-0000-0000-0000-000000000001"), "g").alias("r"),
        tag_key(F.lit("env"), F.lit("prod")).alias("t"),
    ).first()
    assert row["m"] == "A2C7F3AF-58CF-688D-56A0-B2D7F81C1A09"
    assert row["r"] == "B5018195-95DA-C5EE-A0D2-9A071D36DD0B"
    assert row["t"] == "4ED93636-B4E2-0D03-C075-3A9160D0BF91"


def test_keys_ignore_case_and_trailing_blanks(spark):
    df = spark.createDataFrame([("Storage ", "BLOB", "LRS Data Stored", "ENV ", "Prod ")], "c string, s string, n string, tn string, tv string")
    row = df.select(meter_key("c", "s", "n").alias("m"), tag_key("tn", "tv").alias("t")).first()
    assert row["m"] == "A2C7F3AF-58CF-688D-56A0-B2D7F81C1A09"
    assert row["t"] == "4ED93636-B4E2-0D03-C075-3A9160D0BF91"


def test_resource_name(spark):
    df = spark.createDataFrame([("a/b/c",), ("abc",), ("a/",), ("",)], "i string")
    assert [r[0] for r in df.select(resource_name("i")).collect()] == ["c", "abc", "", ""]


def test_fold(spark):
    df = spark.createDataFrame([("Prod ",), ("PROD",), (" prod",)], "x string")
    assert [r[0] for r in df.select(fold("x")).collect()] == ["prod", "prod", " prod"]


def test_calendar_vectors(spark):
    cases = {
        dt.date(2000, 12, 31): ("W54", 7),
        dt.date(2019, 12, 31): ("W53", 2),
        dt.date(2020, 1, 4): ("W01", 6),
        dt.date(2020, 1, 5): ("W02", 7),
        dt.date(2021, 1, 1): ("W01", 5),
    }
    df = spark.createDataFrame([(d,) for d in cases], "Date date")
    cal = calendar_columns("Date")
    rows = df.select("Date", *[c.alias(n) for n, c in cal.items()]).collect()
    for r in rows:
        assert (r["WeekName"], r["Weekday"]) == cases[r["Date"]]
    r = [x for x in rows if x["Date"] == dt.date(2020, 1, 4)][0]
    assert (r["Year"], r["MonthName"], r["QuarterName"], r["YearQuarter"], r["YearMonth"], r["YearWeek"]) == (
        2020, "M01", "Q1", "2020 Q1", "2020 M01", "2020 W01"
    )


def test_week_numbers_stay_in_range(spark):
    df = spark.range(0, 366 * 40).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int")).alias("Date"))
    week = calendar_columns("Date")["WeekName"]
    stats = df.select(F.substring(week, 2, 2).cast("int").alias("w")).agg(F.min("w"), F.max("w")).first()
    assert stats[0] == 1 and stats[1] == 54
