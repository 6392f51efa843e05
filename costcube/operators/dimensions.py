"""Dimensions derived from the usage records themselves.

There is no master data: meters, calendar dates, organisation paths,
locations and tag pairs are all distinct values of the facts. Names of
departments, accounts and subscriptions change over time, so each id takes
the name it carried most recently, which relabels all its history. Spellings
that differ only in case or trailing blanks are one value, shown as their
smallest binary spelling.

Each dimension is a hash aggregate with map-side partial aggregation, so hot
keys (one subscription may hold a large share of the records) are reduced
before the shuffle. Hash keys are computed after the distinct, not per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costcube.functions.calendar import calendar_columns
from costcube.functions.keys import fold, meter_key, resource_group_key, subscription_label, tag_key
from costcube.functions.tags import is_visible_tag
from costcube.session import checkpoint_root


def latest_names(records: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """For each id, the name group seen last, shown as its smallest spelling.

    Names group by fold; a group's last date is its max(Date); the latest
    group wins and ties go to the smaller folded name. Two aggregates instead
    of a window: the second picks the winner with ``min`` of a struct ordered
    by (-last day, folded name, spelling).
    """
    per_name = records.groupBy(id_col, fold(name_col).alias("_folded")).agg(
        F.max("Date").alias("_last"), F.min(name_col).alias("_spelling")
    )
    best = per_name.groupBy(id_col).agg(
        F.min(F.struct((-F.unix_date("_last")).alias("_age"), "_folded", "_spelling")).alias("_best")
    )
    return best.select(id_col, F.col("_best._spelling").alias(name_col))


def latest_department_names(records: DataFrame) -> DataFrame:
    return latest_names(records, "DepartmentId", "DepartmentName")


def latest_account_names(records: DataFrame) -> DataFrame:
    return latest_names(records, "AccountId", "AccountName")


def latest_subscription_names(records: DataFrame) -> DataFrame:
    return latest_names(records, "SubscriptionGuid", "SubscriptionName")


def name_history(records: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Every folded name an id carried: spelling, first and last date, records, is_latest."""
    history = records.groupBy(id_col, fold(name_col).alias("_folded")).agg(
        F.min(name_col).alias(name_col),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("records"),
    )
    winner = history.groupBy(id_col).agg(
        F.min(F.struct((-F.unix_date("last_date")).alias("_age"), "_folded")).alias("_best")
    )
    return (
        history.join(winner, id_col, "left")
        .withColumn("is_latest", F.col("_folded") == F.col("_best._folded"))
        .select(id_col, name_col, "first_date", "last_date", "records", "is_latest")
    )


def canonical_resource_groups(records: DataFrame) -> DataFrame:
    """One spelling per resource group within (department, account, subscription)."""
    groups = records.groupBy(
        "DepartmentId", "AccountId", "SubscriptionGuid", fold("ResourceGroup").alias("_folded")
    ).agg(F.min("ResourceGroup").alias("ResourceGroup"))
    return groups.select(
        resource_group_key("DepartmentId", "AccountId", "SubscriptionGuid", "ResourceGroup").alias(
            "ResourceGroupId"
        ),
        "DepartmentId",
        "AccountId",
        "SubscriptionGuid",
        "ResourceGroup",
    )


def _latest_from_history(history: DataFrame, id_col: str, folded: str, name_col: str) -> DataFrame:
    """Latest name per id from pre-aggregated (id, folded name, last date, spelling) rows."""
    per_name = history.groupBy(id_col, F.col(folded).alias("_folded")).agg(
        F.max("_last").alias("_last"), F.min(name_col).alias("_spelling")
    )
    best = per_name.groupBy(id_col).agg(
        F.min(F.struct((-F.unix_date("_last")).alias("_age"), "_folded", "_spelling")).alias("_best")
    )
    return best.select(id_col, F.col("_best._spelling").alias(name_col))


class OrgNames:
    """The small per-id tables that label organisation paths, built once per job.

    One pass over the records reduces them to their distinct (ids, folded
    names, folded group) combinations with last dates and spellings; that
    small history is checkpointed to the shared checkpoint folder, and the
    latest-name and canonical-group tables are all derived from it, so the
    fact is read once for the names however many tables use them.
    """

    def __init__(self, records: DataFrame):
        checkpoint_root(records.sparkSession)
        history = records.groupBy(
            "DepartmentId",
            fold("DepartmentName").alias("_fd"),
            "AccountId",
            fold("AccountName").alias("_fa"),
            "SubscriptionGuid",
            fold("SubscriptionName").alias("_fs"),
            fold("ResourceGroup").alias("_rg"),
        ).agg(
            F.max("Date").alias("_last"),
            F.min("DepartmentName").alias("DepartmentName"),
            F.min("AccountName").alias("AccountName"),
            F.min("SubscriptionName").alias("SubscriptionName"),
            F.min("ResourceGroup").alias("ResourceGroup"),
        ).checkpoint()
        self.departments = _latest_from_history(history, "DepartmentId", "_fd", "DepartmentName")
        self.accounts = _latest_from_history(history, "AccountId", "_fa", "AccountName")
        self.subscriptions = _latest_from_history(history, "SubscriptionGuid", "_fs", "SubscriptionName").withColumn(
            "SubscriptionNameId", F.concat(F.col("SubscriptionName"), F.lit(" ("), F.col("SubscriptionGuid"), F.lit(")"))
        )
        self.groups = history.groupBy("DepartmentId", "AccountId", "SubscriptionGuid", "_rg").agg(
            F.min("ResourceGroup").alias("ResourceGroup")
        )

    def labels(self) -> dict[str, DataFrame]:
        return {
            "DepartmentName": _labels(self.departments, "DepartmentName"),
            "AccountName": _labels(self.accounts, "AccountName"),
            "SubscriptionName": _labels(self.subscriptions, "SubscriptionName"),
            "SubscriptionNameId": _labels(self.subscriptions, "SubscriptionNameId"),
            "ResourceGroup": _labels(self.groups, "ResourceGroup"),
        }


def _labels(source: DataFrame, col: str) -> DataFrame:
    return source.groupBy(fold(col).alias("_key")).agg(F.min(col).alias(col))


def org_dimension(records: DataFrame, names: "OrgNames | None" = None) -> DataFrame:
    """Department-account-subscription-group paths under the latest names.

    A subscription that moved account keeps a path under each account. The
    three name tables hold one row per id and join to the (much smaller)
    distinct paths, never to the fact.
    """
    names = names or OrgNames(records)
    paths = names.groups.select(
        resource_group_key("DepartmentId", "AccountId", "SubscriptionGuid", "ResourceGroup").alias("ResourceGroupId"),
        "DepartmentId",
        "AccountId",
        "SubscriptionGuid",
        "ResourceGroup",
    )
    org = (
        paths.join(names.departments, "DepartmentId", "left")
        .join(names.accounts, "AccountId", "left")
        .join(names.subscriptions.drop("SubscriptionNameId"), "SubscriptionGuid", "left")
    )
    return org.select(
        "ResourceGroupId",
        "DepartmentId",
        "AccountId",
        "DepartmentName",
        "AccountName",
        "SubscriptionName",
        "SubscriptionGuid",
        "ResourceGroup",
        subscription_label("SubscriptionName", "SubscriptionGuid").alias("SubscriptionNameId"),
    )


def meter_dimension(records: DataFrame) -> DataFrame:
    """Meters keyed by the hash of folded category, subcategory and name.

    The feed's MeterId is ignored because the feed reuses it for different
    meters. The distinct runs first; keys are hashed on distinct rows, then a
    second small aggregate makes the key unique.
    """
    distinct = records.groupBy(
        fold("MeterCategory").alias("_c"), fold("MeterSubCategory").alias("_s"), fold("MeterName").alias("_n")
    ).agg(
        F.min("MeterCategory").alias("MeterCategory"),
        F.min("MeterSubCategory").alias("MeterSubcategory"),
        F.min("MeterName").alias("MeterName"),
    )
    keyed = distinct.withColumn("NewMeterId", meter_key("_c", "_s", "_n"))
    return keyed.groupBy("NewMeterId").agg(
        F.min("MeterCategory").alias("MeterCategory"),
        F.min("MeterSubcategory").alias("MeterSubcategory"),
        F.min("MeterName").alias("MeterName"),
    )


def date_dimension(records: DataFrame) -> DataFrame:
    """One row per date present in the facts, with its calendar labels."""
    dates = records.select("Date").distinct()
    return dates.select("Date", *[c.alias(n) for n, c in calendar_columns("Date").items()])


def location_dimension(records: DataFrame) -> DataFrame:
    """One row per folded location, shown as its smallest spelling."""
    return records.groupBy(fold("Location").alias("_folded")).agg(F.min("Location").alias("Location")).select(
        "Location"
    )


def visible_tags(tags: DataFrame) -> DataFrame:
    """Tag rows whose names are not hidden system tags; hidden rows stay stored."""
    return tags.where(is_visible_tag("TagName"))


def tag_dimension(tags: DataFrame) -> DataFrame:
    """Distinct visible (folded name, folded value) pairs with their keys."""
    pairs = visible_tags(tags).groupBy(fold("TagName").alias("_n"), fold("TagValue").alias("_v")).agg(
        F.min("TagName").alias("TagName"), F.min("TagValue").alias("TagValue")
    )
    return pairs.select(tag_key("_n", "_v").alias("TagNameValueId"), "TagName", "TagValue")


def tag_bridge(tags: DataFrame) -> DataFrame:
    """Visible tag rows as (RecordId, TagNameValueId, TagName, TagValue)."""
    return visible_tags(tags).select(
        "RecordId", tag_key("TagName", "TagValue").alias("TagNameValueId"), "TagName", "TagValue"
    )


def usage_fact(records: DataFrame) -> DataFrame:
    """The model's fact table: ten columns with the meter and resource-group keys."""
    return records.select(
        "RecordId",
        resource_group_key("DepartmentId", "AccountId", "SubscriptionGuid", "ResourceGroup").alias(
            "ResourceGroupId"
        ),
        meter_key("MeterCategory", "MeterSubCategory", "MeterName").alias("NewMeterId"),
        "Date",
        "Location",
        "InstanceId",
        "Product",
        "Cost",
        "ConsumedQuantity",
        "UnitOfMeasure",
    )
