"""Hierarchy subtotals with exact measures.

A hierarchy rollup returns one total row (level 0) and, for each level k, one
row per distinct combination of the first k labels, deeper labels null. Text
labels group by their folded value, each level on its own, and show the
smallest binary spelling of that folded value in the source column.

Exact distinct counts cannot be summed from children, and each rollup level
multiplies the rows it reads, so the fact is first reduced to one row per
(leaf labels, folded instance) with partial sums. Only that leaf table is
expanded by the rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costcube.functions.keys import fold
from costcube.functions.measures import MEASURES, merged_measures

INSTANCE = "instance"


def record_leaf(records: DataFrame, text_cols: list[str], plain_cols: list[str] = ()) -> DataFrame:
    """Reduce fact rows to (folded text labels, plain labels, folded instance).

    Each leaf row keeps the smallest spelling of every text label and the
    partial sums of cost, quantity and records.
    """
    folded = [fold(c).alias(f"_f{i}") for i, c in enumerate(text_cols)]
    leaf = records.groupBy(*folded, *plain_cols, fold("InstanceId").alias(INSTANCE)).agg(
        F.sum("Cost").alias("cost"),
        F.sum("ConsumedQuantity").alias("quantity"),
        F.count(F.lit(1)).alias("records"),
        *[F.min(c).alias(c) for c in text_cols],
    )
    return leaf.drop(*[f"_f{i}" for i in range(len(text_cols))])


def label_table(leaf: DataFrame, col: str, key: str) -> DataFrame:
    """Folded value -> smallest spelling over the whole source column."""
    return leaf.groupBy(fold(col).alias(key)).agg(F.min(col).alias(col))


def source_labels(source: DataFrame, col: str) -> DataFrame:
    """Label table (``_key``, col) from a small source table of the column's values."""
    return source.groupBy(fold(col).alias("_key")).agg(F.min(col).alias(col))


def _labels_for(leaf: DataFrame, labels: dict | None, col: str, key: str) -> DataFrame:
    if labels and col in labels:
        return labels[col].withColumnRenamed("_key", key)
    return label_table(leaf, col, key)


def rollup_leaf(
    leaf: DataFrame,
    levels: list[str],
    text_levels: set[str] | None = None,
    measures=MEASURES,
    labels: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Rollup of leaf rows (from ``record_leaf`` or an equivalent pre-aggregate).

    ``levels`` are label columns from the top of the hierarchy down;
    ``text_levels`` (default: all string-typed levels) group by fold.
    ``labels`` may give, per text level, a small table (``_key``, label) of
    smallest spellings; without one the spellings are taken from the leaf
    itself, which re-reads it.
    """
    types = dict(leaf.dtypes)
    if text_levels is None:
        text_levels = {c for c in levels if types[c] == "string"}
    keys = [(fold(c) if c in text_levels else F.col(c)).alias(f"_k{i}") for i, c in enumerate(levels)]
    rolled = leaf.rollup(*keys).agg(*merged_measures(INSTANCE, measures), F.grouping_id().alias("_gid"))
    rolled = rolled.withColumn("level", (F.lit(len(levels)) - F.bit_count("_gid")).cast("int"))
    for i, c in enumerate(levels):
        if c in text_levels:
            rolled = rolled.join(_labels_for(leaf, labels, c, f"_k{i}"), f"_k{i}", "left")
        else:
            rolled = rolled.withColumn(c, F.col(f"_k{i}"))
    return rolled.select("level", *levels, *measures)


def grouped_leaf(
    leaf: DataFrame, groups: list[str], measures=MEASURES, labels: dict[str, DataFrame] | None = None
) -> DataFrame:
    """One level of a leaf table: group by folded text labels.

    Each text label shows the smallest spelling of its folded value over the
    whole source column, so a category spelled 'Storage' in one month and
    'storage' in another carries one label in every month.
    """
    types = dict(leaf.dtypes)
    text = [c for c in groups if types[c] == "string"]
    keys = [(fold(c) if c in text else F.col(c)).alias(f"_k{i}") for i, c in enumerate(groups)]
    if len(groups) == 1 and text:
        out = leaf.groupBy(keys[0]).agg(F.min(groups[0]).alias(groups[0]), *merged_measures(INSTANCE, measures))
        return out.select(*groups, *measures)
    out = leaf.groupBy(*keys).agg(*merged_measures(INSTANCE, measures))
    for i, c in enumerate(groups):
        if c in text:
            out = out.join(_labels_for(leaf, labels, c, f"_k{i}"), f"_k{i}", "left")
        else:
            out = out.withColumn(c, F.col(f"_k{i}"))
    return out.select(*groups, *measures)
