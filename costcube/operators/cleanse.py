"""Repair and validate export rows against the store's types and widths.

Repairs: null text becomes ''; GUID text is upper-cased; a missing
ResourceGuid becomes the all-zero GUID; an empty ConsumedService is taken from
the 7th '/'-separated field of a '/subscriptions/...' InstanceId.

Rules: Date, numbers, integers and the boolean are present; |Cost| < 10^6 and
|ConsumedQuantity|, |ResourceRate| < 10^12 (the store's decimal ranges); text
fits its width; tags are '' or a flat JSON object with unique folded names of
at most 442 characters. A row breaking any rule is rejected with one reason
code per broken rule. The check is a single projection, so it runs map-side
with no shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costcube.functions.tags import with_parsed_tags
from costcube.session import prepare_for_validation
from costcube.schema import (
    ALL_FEED_FIELDS,
    BIGINT_FIELDS,
    BOOLEAN_FIELDS,
    DATE_FIELDS,
    DECIMAL_FIELDS,
    FEED_FIELDS,
    GUID_FIELDS,
    INT_FIELDS,
    TEXT_FIELDS,
    TEXT_WIDTHS,
    ZERO_GUID,
    store_type,
)

log = logging.getLogger(__name__)

# Exclusive upper bounds of the absolute value each decimal field may take in the store.
DECIMAL_LIMITS = {"Cost": 10**6, "ConsumedQuantity": 10**12, "ResourceRate": 10**12}

REASONS = "reasons"


class RejectedRowsError(RuntimeError):
    """Raised when a load finds invalid export rows and quarantine is not allowed."""


def filter_date_range(rows: DataFrame, date_from, date_to, undated: bool = False) -> DataFrame:
    """Rows dated in the inclusive range, and with ``undated`` those without a date; applied before any repair so Parquet can prune."""
    inside = F.col("Date").between(F.lit(date_from), F.lit(date_to))
    return rows.where(inside | F.col("Date").isNull() if undated else inside)


def repair_export_rows(rows: DataFrame) -> DataFrame:
    """Apply the field repairs; other columns pass through unchanged."""
    repaired = {c: F.coalesce(F.col(c), F.lit("")) for c in TEXT_FIELDS}
    for c in GUID_FIELDS:
        repaired[c] = F.upper(repaired[c])
    repaired["ResourceGuid"] = F.when(
        F.col("ResourceGuid").isNull() | (F.col("ResourceGuid") == ""), F.lit(ZERO_GUID)
    ).otherwise(F.upper("ResourceGuid"))
    instance = F.coalesce(F.col("InstanceId"), F.lit(""))
    service = F.coalesce(F.col("ConsumedService"), F.lit(""))
    repaired["ConsumedService"] = F.when(
        (service == "") & F.lower(instance).startswith("/subscriptions/"),
        F.split_part(instance, F.lit("/"), F.lit(7)),
    ).otherwise(service)
    return rows.withColumns(repaired)


TAG_FLAGS = ("malformed", "nested", "duplicate_name", "long_name")


def _reason_codes() -> Column:
    checks = []
    for c in INT_FIELDS + BIGINT_FIELDS + BOOLEAN_FIELDS + DATE_FIELDS + list(DECIMAL_FIELDS):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"missing:{c}")))
    for c, limit in DECIMAL_LIMITS.items():
        checks.append(F.when(F.abs(F.col(c)) >= F.lit(limit), F.lit(f"out_of_range:{c}")))
    for c in TEXT_FIELDS:
        width = TEXT_WIDTHS[c]
        if width is not None:
            checks.append(F.when(F.length(F.col(c)) > width, F.lit(f"too_long:{c}")))
    for flag in TAG_FLAGS:
        checks.append(F.when(F.col(f"_tag_{flag}"), F.lit(f"tags_{flag}")))
    return F.array_compact(F.array(*checks))


def check_export_rows(rows: DataFrame) -> DataFrame:
    """Repair rows and add ``reasons``; fields take store types, Tags becomes pairs.

    Key columns (anything that is not a feed field, such as export_id and
    line_no) are kept in front.
    """
    prepare_for_validation(rows.sparkSession)
    keys = [c for c in rows.columns if c not in ALL_FEED_FIELDS]
    parsed = with_parsed_tags(repair_export_rows(rows), "Tags")
    checked = parsed.withColumn(REASONS, _reason_codes())
    typed = [F.col(c).try_cast(store_type(c)).alias(c) for c in FEED_FIELDS]
    return checked.select(*keys, *typed, F.col("_tag_pairs").alias("Tags"), REASONS)


def validate_export_rows(rows: DataFrame) -> DataFrame:
    """Rows passing every rule, repaired and typed, repeated lines included."""
    checked = check_export_rows(rows)
    return checked.where(F.size(REASONS) == 0).drop(REASONS)


def quarantine_export_rows(rows: DataFrame) -> DataFrame:
    """Rows breaking at least one rule: their keys and reason codes."""
    checked = check_export_rows(rows)
    keys = [c for c in rows.columns if c not in ALL_FEED_FIELDS]
    return checked.where(F.size(REASONS) > 0).select(*keys, REASONS)


def split_export_rows(
    rows: DataFrame, quarantine_path: str | None = None, allow_rejects: bool = False
) -> DataFrame:
    """Valid rows of a load, repaired and typed; see ``split_checked_rows`` for the others."""
    return split_checked_rows(check_export_rows(rows), quarantine_path, allow_rejects)


def split_checked_rows(checked: DataFrame, quarantine_path: str | None = None, allow_rejects: bool = False) -> DataFrame:
    """Valid rows among checked ones; rejected rows go to a quarantine table.

    By default a load fails when any row is rejected, as one bad line fails
    the whole export. With ``allow_rejects`` the rejects are written to
    ``quarantine_path`` (with their reasons), which must then be given, and the load
    goes on with the valid rows.
    """
    if allow_rejects and quarantine_path is None:
        raise ValueError("rejected rows need a quarantine path")
    rejects = checked.where(F.size(REASONS) > 0)
    keys = [c for c in checked.columns if c not in ALL_FEED_FIELDS and c != REASONS]
    if quarantine_path is not None:
        rejects.select(*keys, REASONS).write.mode("overwrite").parquet(quarantine_path)
        n_rejects = checked.sparkSession.read.parquet(quarantine_path).count()
    else:
        n_rejects = rejects.limit(1).count()
    if n_rejects and not allow_rejects:
        raise RejectedRowsError(f"{n_rejects} export row(s) failed validation")
    if n_rejects:
        log.warning("quarantined %d export row(s) at %s", n_rejects, quarantine_path)
    return checked.where(F.size(REASONS) == 0).drop(REASONS)


def explode_tags(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per tag of each row: keys, TagName, TagValue; untagged rows yield none."""
    return rows.select(*keys, F.inline("Tags")).withColumnsRenamed(
        {"name": "TagName", "value": "TagValue"}
    )


def profile_max_lengths(rows: DataFrame, group_keys: list[str], fields: list[str]) -> DataFrame:
    """Longest value (in characters) of each text field per group; 0 when all null or ''.

    One aggregate computes every field at once, then an unpivot turns the
    wide result into (column_name, max_length) rows.
    """
    wide = rows.groupBy(*group_keys).agg(
        *[F.coalesce(F.max(F.length(c)), F.lit(0)).cast("int").alias(c) for c in fields]
    )
    return wide.unpivot(group_keys, fields, "column_name", "max_length")
