"""The star-schema model: seven tables, a query API and SQL registration.

``refresh_model`` rebuilds all seven tables from the store in full: the fact,
meters, dates, organisation, locations, tag pairs and the hidden tag bridge.
``query`` answers any measures by any attributes under any filters. It joins
only the dimensions a question uses (the planner cannot drop a join to a
dimension it does not know is unique), turns tag filters into a semi-join so a
record counts once, and groups by tag through distinct (record, tag) pairs.
Filters on different columns are ANDed; values within one column are ORed;
text compares folded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.functions.keys import _GUID_LAYOUT, _GUID_PATTERN, fold
from costcube.functions.measures import MEASURES, merged_measures
from costcube.operators import dimensions as dims
from costcube.operators.rollup import INSTANCE, source_labels

TABLES = ["fact", "meters", "dates", "org", "locations", "tags", "bridge"]


@dataclass
class Model:
    fact: DataFrame
    meters: DataFrame
    dates: DataFrame
    org: DataFrame
    locations: DataFrame
    tags: DataFrame
    bridge: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


def refresh_model(records: DataFrame, tags: DataFrame) -> Model:
    """All seven model tables, derived from the records and their tag rows."""
    return Model(
        fact=dims.usage_fact(records),
        meters=dims.meter_dimension(records),
        dates=dims.date_dimension(records),
        org=dims.org_dimension(records),
        locations=dims.location_dimension(records),
        tags=dims.tag_dimension(tags),
        bridge=dims.tag_bridge(tags).select("RecordId", "TagNameValueId"),
    )


def write_model(model: Model, path: str) -> None:
    """Materialise the model: one Parquet table per model table under ``path``."""
    for name, df in model.tables().items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")


def read_model(spark: SparkSession, path: str) -> Model:
    return Model(**{name: spark.read.parquet(f"{path}/{name}") for name in TABLES})


# Model table of dimension attributes and the fact column that leads to it.
DIMENSION_KEYS = {"meters": "NewMeterId", "dates": "Date", "org": "ResourceGroupId"}


def attributes(model: Model) -> dict[str, str]:
    """Every column a question may group or filter by, with its model table."""
    owners = {}
    for table in ("tags", "org", "dates", "meters", "fact"):
        owners |= dict.fromkeys(getattr(model, table).columns, table)
    return owners


def _value_filter(df: DataFrame, column: str, values) -> DataFrame:
    text = dict(df.dtypes)[column] == "string"
    return df.where(fold(column).isin([fold(F.lit(v)) for v in values]) if text else F.col(column).isin(list(values)))


def _selected(model: Model, filters: dict, by=()) -> tuple[DataFrame, DataFrame | None]:
    """Fact rows with the attributes in use, and the tag rows that meet the tag filters (None without any).

    A record passes the tag filters if one of its tags meets all of them.
    """
    owners = attributes(model)
    names = [*by, *filters]
    if unknown := [c for c in names if c not in owners]:
        raise ValueError(f"unknown attributes: {unknown}")
    fact = model.fact
    for table, key in DIMENSION_KEYS.items():
        if columns := sorted({c for c in names if owners[c] == table}):
            fact = fact.join(getattr(model, table).select(key, *columns), key, "left")
    for column, values in filters.items():
        if owners[column] != "tags":
            fact = _value_filter(fact, column, values)
    tag_filters = {c: v for c, v in filters.items() if owners[c] == "tags"}
    tag_names = [c for c in names if owners[c] == "tags"]
    if not tag_names:
        return fact, None
    tags = model.tags
    for column, values in tag_filters.items():
        tags = _value_filter(tags, column, values)
    chosen = model.bridge.select("RecordId", "TagNameValueId").join(tags, "TagNameValueId")
    return fact.join(chosen.select("RecordId"), "RecordId", "left_semi"), chosen


def query(model: Model, measures=MEASURES, by=(), filters: dict | None = None) -> DataFrame:
    """Measures grouped by attributes under filters, joining only what is used.

    ``filters`` maps an attribute to the values it may take. Tag filters must hold
    on one tag of a record, and only tags that meet them form tag groups, in each of which a
    record counts once. Text groups show the smallest spelling of the model's column.
    """
    by = list(by)
    fact, chosen = _selected(model, dict(filters or {}), by)
    owners = attributes(model)
    tag_by = [c for c in by if owners[c] == "tags"]
    if tag_by:
        groups = chosen.select("RecordId", *[fold(c).alias(c) for c in tag_by]).distinct()
        fact = fact.join(groups, "RecordId")
    text = {c for c, kind in fact.select(*by).dtypes if kind == "string"}
    keys = [f"_k{i}" for i in range(len(by))]
    leaf = fact.groupBy(*[(fold(c) if c in text else F.col(c)).alias(k) for c, k in zip(by, keys, strict=True)], fold("InstanceId").alias(INSTANCE)).agg(
        F.sum("Cost").alias("cost"), F.sum("ConsumedQuantity").alias("quantity"), F.count(F.lit(1)).alias("records")
    )
    out = leaf.groupBy(*keys).agg(*merged_measures(INSTANCE, measures))
    for c, key in zip(by, keys, strict=True):
        if c in text:
            out = out.join(source_labels(getattr(model, owners[c]), c).withColumnRenamed("_key", key), key, "left")
        else:
            out = out.withColumnRenamed(key, c)
    return out.select(*by, *measures)


def drill_through(model: Model, filters: dict | None = None) -> DataFrame:
    """Rows behind a cost, quantity or count cell."""
    rows, _ = _selected(model, dict(filters or {}))
    return rows.select(
        "RecordId", "Date", "Product", F.col("Cost").alias("ExtendedCost"), "ConsumedQuantity", "UnitOfMeasure", "InstanceId"
    )


def drill_through_instances(model: Model, filters: dict | None = None) -> DataFrame:
    """Instance ids behind a distinct-count cell: one per record, not de-duplicated."""
    return _selected(model, dict(filters or {}))[0].select("InstanceId")


# ----------------------------------------------------------------- SQL

SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION fold(x STRING) RETURNS STRING RETURN lower(rtrim(x))",
    "CREATE OR REPLACE TEMPORARY FUNCTION guid_of_md5(h STRING) RETURNS STRING "
    f"RETURN regexp_replace(upper(h), '{_GUID_PATTERN}', '{_GUID_LAYOUT}')",
    "CREATE OR REPLACE TEMPORARY FUNCTION meter_key(c STRING, s STRING, n STRING) RETURNS STRING "
    "RETURN guid_of_md5(md5(concat(lower(rtrim(c)), ':', lower(rtrim(s)), ':', lower(rtrim(n)))))",
    "CREATE OR REPLACE TEMPORARY FUNCTION resource_group_key(d INT, a INT, g STRING, r STRING) RETURNS STRING "
    "RETURN guid_of_md5(md5(concat(cast(d AS STRING), ':', cast(a AS STRING), ':', upper(g), ':', lower(rtrim(r)))))",
    "CREATE OR REPLACE TEMPORARY FUNCTION tag_key(n STRING, v STRING) RETURNS STRING "
    "RETURN guid_of_md5(md5(encode(concat(lower(rtrim(n)), ':', lower(rtrim(v))), 'UTF-16LE')))",
    "CREATE OR REPLACE TEMPORARY FUNCTION resource_name(i STRING) RETURNS STRING RETURN substring_index(i, '/', -1)",
]


def register_sql(spark: SparkSession, records: DataFrame, tags: DataFrame) -> list[str]:
    """Register the key functions and the model views for SQL; returns the view names.

    The functions are SQL-language functions, inlined by the optimizer, so
    queries that call them stay in generated code.
    """
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
    views = {
        "usage_fact": dims.usage_fact(records),
        "meter_dimension": dims.meter_dimension(records),
        "date_dimension": dims.date_dimension(records),
        "org_dimension": dims.org_dimension(records),
        "location_dimension": dims.location_dimension(records),
        "tag_dimension": dims.tag_dimension(tags),
        "tag_bridge": dims.tag_bridge(tags),
        "latest_department_names": dims.latest_department_names(records),
        "latest_account_names": dims.latest_account_names(records),
        "latest_subscription_names": dims.latest_subscription_names(records),
        "canonical_resource_groups": dims.canonical_resource_groups(records),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
