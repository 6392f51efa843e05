"""Small-row builders shared by the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from costcube.schema import FEED_FIELDS, STORE_COLUMNS, store_schema, store_type
from pyspark.sql import types as T


def record(**values):
    """One usage record with neutral defaults for every field not given."""
    row = {}
    for name in FEED_FIELDS:
        t = store_type(name)
        if isinstance(t, T.StringType):
            row[name] = ""
        elif isinstance(t, (T.IntegerType, T.LongType)):
            row[name] = 0
        elif isinstance(t, T.BooleanType):
            row[name] = False
        elif isinstance(t, T.DateType):
            row[name] = dt.date(2026, 3, 1)
        else:
            row[name] = Decimal("0")
    row["RecordId"] = values.pop("RecordId", "R")
    row["Tags"] = values.pop("Tags", [])
    for key, value in values.items():
        row[key] = Decimal(str(value)) if key in ("Cost", "ConsumedQuantity", "ResourceRate") else value
    return row


def records_df(spark, rows):
    schema = store_schema()
    return spark.createDataFrame([tuple(r[c] for c in STORE_COLUMNS) for r in rows], schema)


def tags_df(spark, rows):
    return spark.createDataFrame(rows, "RecordId string, TagName string, TagValue string")


def bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(sorted(tuple(x) for x in v))
    return v
