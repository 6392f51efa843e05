"""Parquet tables of a deployment folder.

``folder`` holds one Parquet table per name: ``usage_records`` (the committed
store, tags apart), ``usage_tags``, ``usage_exports`` (the manifest of landed
export files) and ``export_rows`` (their lines, bound by header name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_records")


def read_usage_tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_tags")


def read_usage_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_exports")


def read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_rows")
