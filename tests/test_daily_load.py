"""Daily loads that are repeated or stop on the way, on small exports that the tests make up."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F
from costcube.plans import loads
from tests.helpers import record, records_df

D = dt.date
TODAY = D(2026, 4, 13)


class Stopped(Exception):
    pass


def export_lines(spark, lines):
    """Landed lines from (export_id, date, cost); line numbers follow their order."""
    rows = records_df(spark, [record(Date=date, Cost=cost, RecordId=str(i)) for i, (_, date, cost) in enumerate(lines)])
    ids = spark.createDataFrame([(str(i), export_id, i) for i, (export_id, *_) in enumerate(lines)], "RecordId string, export_id long, line_no long")
    return rows.join(ids, "RecordId").drop("RecordId").withColumn("Tags", F.lit('{"env": "prod"}'))


def manifest(spark, rows):
    return spark.createDataFrame(
        [(export_id, lo, hi, dt.datetime(2026, 4, 1) + dt.timedelta(days=export_id)) for export_id, lo, hi in rows],
        "export_id long, range_from date, range_to date, landed_at timestamp",
    )


WANTED = [(f"03-{d}", d) for d in range(20, 27)] + [("03-28", 1), ("03-30", 2), ("04-01", 5), ("04-01", 5), ("04-03", 6)]


def test_rejects_of_stream_and_batch_are_compared(spark):
    rows = lambda *lines: spark.createDataFrame([(1, line, [reason]) for line, reason in lines], "export_id long, line_no long, reasons array<string>")
    found = loads.compare_rejects(rows((1, "a"), (2, "b")), rows((2, "c"), (3, "d"))).orderBy("line_no").collect()
    assert [tuple(r[1:]) for r in found] == [(1, True, False, ["a"]), (2, True, True, ["b"]), (3, False, True, ["d"])]
