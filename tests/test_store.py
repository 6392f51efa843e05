import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from costcube.plans import loads
from tests.helpers import record, records_df

D = dt.date


def march_store(spark):
    return records_df(spark, [
        record(RecordId=f"r{d}", Date=D(2026, 3, d), Cost=d, Tags=[("k", f"v{d}")]) for d in range(1, 6)
    ])


def staged_rows(spark, days, export_id=7):
    rows = []
    for i, d in enumerate(days):
        r = record(RecordId="unused", Date=d, Cost=100 + i, Tags=[("n", "x")])
        r.pop("RecordId")
        rows.append(r)
    recs = records_df(spark, [dict(r, RecordId="x") for r in rows]).drop("RecordId")
    return recs.withColumn("export_id", F.lit(export_id).cast("bigint")).withColumn("line_no", F.monotonically_increasing_id())


def manifest(spark, rows):
    return spark.createDataFrame(
        [(e, f, t, dt.datetime(2026, 4, 1) + dt.timedelta(hours=h)) for e, f, t, h in rows],
        "export_id bigint, range_from date, range_to date, landed_at timestamp",
    )


def test_date_sources_take_last_applied_nonempty_slice(spark):
    exports = manifest(spark, [(1, D(2026, 3, 1), D(2026, 3, 3), 0), (2, D(2026, 3, 2), D(2026, 3, 4), 1), (3, D(2026, 3, 3), D(2026, 3, 3), 2)])
    valid = spark.createDataFrame([(1, D(2026, 3, 1)), (2, D(2026, 3, 4))], "export_id bigint, Date date")
    sources = {r["Date"].day: r["export_id"] for r in loads.date_source_export(exports, valid).collect()}
    # export 3 has no rows, so it restates nothing; export 2 wins the days of its slice.
    assert sources == {1: 1, 2: 2, 3: 2, 4: 2}


def test_resume_keeps_and_reloads_without_doubles(spark):
    full = spark.createDataFrame(
        [(1, i, D(2026, 3, 20 + i // 3), Decimal(i)) for i in range(12)], "export_id bigint, line_no bigint, Date date, Cost decimal(28,22)"
    )
    stopped = full.where("line_no < 7")
    resumed = loads.resume_stage(stopped, full, D(2026, 3, 20), D(2026, 3, 31))
    assert sorted(r["line_no"] for r in resumed.collect()) == list(range(12))
    empty = loads.resume_stage(full.where("false"), full, D(2026, 3, 20), D(2026, 3, 31))
    assert empty.count() == 12
