"""The four measures of the model and their display precision.

Cost and quantity are exact decimal sums; records counts rows; instances is
the exact number of distinct folded InstanceId values, where '' is a value.
Distinct counts never add across groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costcube.functions.keys import fold

MEASURES = ["cost", "quantity", "records", "instances"]


def measure_columns(names=MEASURES) -> list[Column]:
    """Aggregate expressions for the named measures over fact rows."""
    exprs = {
        "cost": F.sum("Cost").alias("cost"),
        "quantity": F.sum("ConsumedQuantity").alias("quantity"),
        "records": F.count(F.lit(1)).alias("records"),
        "instances": F.count_distinct(fold("InstanceId")).alias("instances"),
    }
    return [exprs[n] for n in names]


def partial_measures(keys: list, df: DataFrame, instance_col: str = "instance") -> DataFrame:
    """Pre-aggregate fact rows to (keys, folded instance) before a rollup.

    Distinct counts cannot be merged from children, so rollups first reduce
    the fact to one row per group key and instance; every rollup level then
    reads this much smaller table.
    """
    return df.groupBy(*keys, fold("InstanceId").alias(instance_col)).agg(
        F.sum("Cost").alias("cost"),
        F.sum("ConsumedQuantity").alias("quantity"),
        F.count(F.lit(1)).alias("records"),
    )


def merged_measures(instance_col: str = "instance", names=MEASURES) -> list[Column]:
    """Aggregates that finish measures from ``partial_measures`` rows."""
    exprs = {
        "cost": F.sum("cost").alias("cost"),
        "quantity": F.sum("quantity").alias("quantity"),
        "records": F.sum("records").cast("bigint").alias("records"),
        "instances": F.count_distinct(instance_col).alias("instances"),
    }
    return [exprs[n] for n in names]


def format_measures(df: DataFrame, cost_scale: int = 2, quantity_scale: int = 2) -> DataFrame:
    """Apply display precision to final sums only: halves round away from zero."""
    out = df
    if "cost" in df.columns:
        out = out.withColumn("cost", F.round("cost", cost_scale).cast(f"decimal(38,{cost_scale})"))
    if "quantity" in df.columns:
        out = out.withColumn(
            "quantity", F.round("quantity", quantity_scale).cast(f"decimal(38,{quantity_scale})")
        )
    for c in ("records", "instances"):
        if c in df.columns:
            out = out.withColumn(c, F.col(c).cast("bigint"))
    return out
