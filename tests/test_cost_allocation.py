"""Charge-back and cost change reports on records made up for these tests, and against plain SQL."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from costcube.plans import jobs, reports
from costcube.sources.tables import read_usage_records

TOTALS = """
SELECT DepartmentId, strftime(Date, '%Y') || ' M' || strftime(Date, '%m') AS YearMonth, sum(Cost) AS cost
FROM read_parquet('{folder}/usage_records.parquet') GROUP BY 1, 2
"""
CHANGES = """
WITH c AS (SELECT Date, Cost FROM read_parquet('{folder}/usage_records.parquet') UNION ALL SELECT Date, Cost FROM read_parquet('{folder}/archive_records.parquet')),
m AS (SELECT date_trunc('month', Date) AS month, sum(Cost) AS cost FROM c GROUP BY 1)
SELECT strftime(a.month, '%Y') || ' M' || strftime(a.month, '%m') AS YearMonth, a.cost, b.cost AS previous_cost
FROM m a JOIN m b ON b.month + INTERVAL 1 MONTH = a.month
"""


def charges(spark, data_dir, rows):
    """Copies of one real record with made-up id, department, day, quantity and cost."""
    one = read_usage_records(spark, f"{data_dir}/sf0.001").limit(1).drop("RecordId", "DepartmentId", "Date", "ConsumedQuantity", "Cost")
    made = spark.createDataFrame(rows, "RecordId string, DepartmentId int, Date date, ConsumedQuantity int, Cost int")
    return made.withColumns({"ConsumedQuantity": F.col("ConsumedQuantity").cast("decimal(28,16)"), "Cost": F.col("Cost").cast("decimal(28,22)")}).join(F.broadcast(one))


def test_shared_cost_follows_the_teams(spark, data_dir):
    day = dt.date(2026, 1, 5)
    costs = [("a", 1, 30), ("b", 1, 10), ("c", 1, 8), ("d", 1, 4), ("e", 2, 5), ("f", 3, -2), ("g", 3, 7)]
    records = charges(spark, data_dir, [(i, d, day, 1, c) for i, d, c in costs])
    tags = [("a", "Team", "Ops "), ("b", "team", "web"), ("c", "team", ""), ("d", "env", "prod"), ("f", "team", "ops")]
    rows = reports.charge_back_by_team(records, spark.createDataFrame(tags, "RecordId string, TagName string, TagValue string")).collect()
    found = {(r.DepartmentId, r.team): (int(r.direct_cost), r.shared_cost, r.charged_cost) for r in rows}
    assert found == {(1, "Ops "): (30, 9.0, 39.0), (1, "web"): (10, 3.0, 13.0), (2, None): (0, 5.0, 5.0), (3, "Ops "): (-2, 0.0, -2.0), (3, None): (0, 7.0, 7.0)}


def test_every_charge_is_allocated(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.charge_back_by_team(spark, folder).groupBy("DepartmentId", "YearMonth").agg(F.sum("charged_cost").alias("cost")).collect()
    expected = {(d, m): float(c) for d, m, c in duckdb.execute(TOTALS.format(folder=folder)).fetchall()}
    assert {(r.DepartmentId, r.YearMonth): r.cost for r in rows} == pytest.approx(expected)


def test_price_and_usage_effects(spark, data_dir):
    months = [(1, 10, 20), (2, 12, 36), (4, 3, 9)]
    records = charges(spark, data_dir, [(str(m), 1, dt.date(2026, m, 9), q, c) for m, q, c in months])
    rows = reports.explain_cost_changes(records).collect()
    found = {r.YearMonth: (int(r.previous_cost), int(r.cost), r.price_effect, r.usage_effect) for r in rows}
    assert found == {"2026 M02": (20, 36, 12.0, 4.0), "2026 M03": (36, 0, 0.0, -36.0), "2026 M04": (0, 9, 0.0, 9.0)}


def test_changes_add_up_over_all_meters(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    changes = jobs.explain_cost_changes(spark, folder).cache()
    rows = changes.groupBy("YearMonth").agg(F.sum("cost").alias("cost"), F.sum("previous_cost").alias("previous_cost")).collect()
    expected = {m: (c.normalize(), p.normalize()) for m, c, p in duckdb.execute(CHANGES.format(folder=folder)).fetchall()}
    assert {r.YearMonth: (r.cost.normalize(), r.previous_cost.normalize()) for r in rows} == expected
    apart = F.abs(F.col("price_effect") + F.col("usage_effect") - (F.col("cost") - F.col("previous_cost")).cast("double"))
    assert changes.where(apart > Decimal("0.0101")).isEmpty()
    assert changes.count() == changes.select("NewMeterId", "UnitOfMeasure", "YearMonth").distinct().count()
