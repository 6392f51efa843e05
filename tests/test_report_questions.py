"""Questions on a small model, tag text and the recovery of a stopped load, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costcube.functions.tags import with_parsed_tags
from costcube.operators.model import attributes, drill_through, query, refresh_model
from costcube.plans import reports
from costcube.sources.tables import read_usage_records


@pytest.fixture(scope="module")
def model(spark, data_dir):
    """Two real records, priced 10 and 40, with tags made up for this test."""
    pair = read_usage_records(spark, f"{data_dir}/sf0.001").orderBy("RecordId").limit(2)
    first = pair.agg(F.min("RecordId")).first()[0]
    records = pair.withColumn("Cost", F.when(F.col("RecordId") == first, 10).otherwise(40).cast("decimal(28,22)")).cache()
    second = records.where(F.col("RecordId") != first).first()["RecordId"]
    tags = [(first, "env", "prod"), (first, "team", "a"), (second, "env", "dev"), (second, "team", "prod")]
    return refresh_model(records, spark.createDataFrame(tags, "RecordId string, TagName string, TagValue string"))


def test_tag_groups_hold_only_tags_that_pass(model):
    rows = query(model, ["cost"], ["TagValue"], {"TagName": ["Team "]}).collect()
    assert {r.TagValue: int(r.cost) for r in rows} == {"a": 10, "prod": 40}


def test_drill_through_needs_one_tag_that_meets_all(model):
    rows = drill_through(model, {"TagName": ["env"], "TagValue": ["prod"]}).collect()
    assert [int(r.ExtendedCost) for r in rows] == [10]


def test_every_attribute_groups_and_filters(model):
    for name in attributes(model):
        values = [r[name] for r in query(model, ["records"], [name]).collect()]
        assert values, name
        assert drill_through(model, {name: values}).count() == 2, name


@pytest.mark.parametrize(
    ("text", "pairs"),
    [
        ("", []),
        (' { } ', []),
        ('{"n": 1.50, "e":1e2, "b":true, "x":null, "q":"a\\"b\\u00e9,{"}', [("n", "1.50"), ("e", "1e2"), ("b", "true"), ("x", ""), ("q", 'a"bé,{')]),
        ('{"long": 1.12345678901234567890123}', [("long", "1.12345678901234567890123")]),
        *((t, None) for t in ('{"a":"1"} xyz', "{'a':'b'}", '{"a":NaN}', '{"a":"1"}{"b":"2"}', "   ", '{"a":{"x":1,"x":2}}', '{"a":[1]}', "[1]", '{"a":01}', '{"a":1,}')),
    ],
)
def test_tag_text(spark, text, pairs):
    row = with_parsed_tags(spark.createDataFrame([(text,)], "Tags string"), "Tags").first()
    if pairs is None:
        assert row["_tag_malformed"] or row["_tag_nested"]
    else:
        assert not row["_tag_malformed"] and not row["_tag_nested"] and [tuple(p) for p in row["_tag_pairs"]] == pairs


def test_meter_rates_that_change(spark):
    day = lambda n: dt.date(2026, 1, n)
    rates = [(1, "2"), (2, "2"), (4, "2"), (4, "3"), (4, "3"), (7, "3")]
    rows = [("Storage", "", "GB" if n % 2 else "gb ", day(n), Decimal(rate), Decimal(1)) for n, rate in rates]
    schema = "MeterCategory string, MeterSubCategory string, MeterName string, Date date, ResourceRate decimal(28,16), Cost decimal(28,22)"
    found = reports.meter_rate_changes(spark.createDataFrame(rows, schema)).orderBy("Date").collect()
    assert [(r.previous_date, r.Date, list(map(int, r.previous_rates)), list(map(int, r.rates)), int(r.cost)) for r in found] == [
        (day(2), day(4), [2], [2, 3], 3),
        (day(4), day(7), [2, 3], [3], 1),
    ]
    assert {r.MeterName for r in found} == {"GB"}


def test_share_of_cost_whose_tag_value_changed(spark):
    records = [("1", dt.date(2026, 1, 3), "/a", 5), ("2", dt.date(2026, 2, 3), "/A ", 30), ("3", dt.date(2026, 2, 9), "/a", 10), ("4", dt.date(2026, 2, 9), "/new", 60)]
    tags = [("1", "env", "dev"), ("2", "Env", "prod"), ("3", "env", "DEV "), ("4", "env", "x"), ("4", "hidden-env", "x")]
    history = reports.tag_value_history(
        spark.createDataFrame(records, "RecordId string, Date date, InstanceId string, Cost int").withColumn("Cost", F.col("Cost").cast("decimal(28,22)")),
        spark.createDataFrame(tags, "RecordId string, TagName string, TagValue string"),
    ).orderBy("YearMonth")
    assert [(r.TagName, int(r.cost), int(r.changed_cost), r.changed_share) for r in history.collect()] == [("Env", 5, 0, 0.0), ("Env", 100, 30, 0.3)]
