"""Cost, quantity and resource-count reports over usage records and tags.

Every function takes DataFrames and returns a DataFrame; nothing is
collected. Measures are exact (decimal sums, exact distinct counts of folded
InstanceId). Calendar labels are pure functions of Date, so reports compute
them on the fact instead of joining the date dimension. Names come from the
latest-name tables, which join to pre-aggregated rows, never to raw facts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costcube.functions.calendar import calendar_columns, year_month
from costcube.functions.keys import fold, meter_key, resource_name, tag_key
from costcube.functions.measures import MEASURES, measure_columns
from costcube.operators import dimensions as dims
from costcube.operators.dimensions import visible_tags
from costcube.operators.model import Model, query
from costcube.operators.rollup import INSTANCE, grouped_leaf, label_table, record_leaf, rollup_leaf, source_labels
from costcube.operators.tagging import (
    record_groups,
    records_with_tags,
    records_without_tags,
    tag_group_leaf,
    tag_selection,
)


def _month_range(year_month_label: str) -> tuple[dt.date, dt.date]:
    """First and last day of a 'YYYY MNN' calendar label."""
    year, month = int(year_month_label[:4]), int(year_month_label[-2:])
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


# ----------------------------------------------------------------- totals


def grand_totals(records: DataFrame) -> DataFrame:
    """The four measures over the whole store; tags play no part."""
    return records.agg(*measure_columns())


def measures_by(records: DataFrame, column: str, measures=MEASURES, label: str | None = None) -> DataFrame:
    """Measures per folded value of one text column, shown as its smallest spelling."""
    label = label or column
    return records.groupBy(fold(column).alias("_k")).agg(
        F.min(column).alias(label), *measure_columns(measures)
    ).select(label, *measures)


def cost_by_consumed_service(records: DataFrame) -> DataFrame:
    return measures_by(records, "ConsumedService")


def cost_by_location(records: DataFrame) -> DataFrame:
    return measures_by(records, "Location")


def quantity_by_unit_of_measure(records: DataFrame) -> DataFrame:
    return measures_by(records, "UnitOfMeasure", ["quantity", "records", "cost"])


def cost_by_resource_name(records: DataFrame) -> DataFrame:
    named = records.withColumn("ResourceName", resource_name("InstanceId"))
    return measures_by(named, "ResourceName")


def daily_cost_by_subscription(records: DataFrame) -> DataFrame:
    return records.groupBy("SubscriptionGuid", "Date").agg(
        F.sum("Cost").alias("cost"), F.count(F.lit(1)).alias("records")
    )


def distinct_instances_by_subscription(records: DataFrame) -> DataFrame:
    counts = records.groupBy("SubscriptionGuid").agg(*measure_columns(["instances", "records"]))
    names = dims.latest_subscription_names(records)
    return counts.join(names, "SubscriptionGuid", "left").select(
        "SubscriptionGuid", "SubscriptionName", "instances", "records"
    )


def resource_count_by_month(records: DataFrame) -> DataFrame:
    leaf = record_leaf(records, [], ["Date"]).withColumn("YearMonth", year_month("Date"))
    return grouped_leaf(leaf, ["YearMonth"], ["instances", "records"])


def cost_by_meter_category_month(records: DataFrame) -> DataFrame:
    leaf = record_leaf(records, ["MeterCategory"], ["Date"]).withColumn("YearMonth", year_month("Date"))
    labels = {"MeterCategory": source_labels(records, "MeterCategory")}
    return grouped_leaf(leaf, ["MeterCategory", "YearMonth"], labels=labels)


# ----------------------------------------------------------------- organisation


def org_leaf(records: DataFrame, with_date: bool = False, names: dims.OrgNames | None = None) -> DataFrame:
    """Fact reduced to (org path, folded instance[, Date]) with latest names attached.

    The fact is aggregated first; the latest-name tables (one row per id) and
    the canonical group spellings (one row per path) then join the reduced
    rows, so no join ever reads raw facts.
    """
    names = names or dims.OrgNames(records)
    plain = ["DepartmentId", "AccountId", "SubscriptionGuid"] + (["Date"] if with_date else [])
    reduced = records.groupBy(*plain, fold("ResourceGroup").alias("_rg"), fold("InstanceId").alias(INSTANCE)).agg(
        F.sum("Cost").alias("cost"), F.sum("ConsumedQuantity").alias("quantity"), F.count(F.lit(1)).alias("records")
    )
    return (
        reduced.join(names.groups, ["DepartmentId", "AccountId", "SubscriptionGuid", "_rg"], "left")
        .join(names.departments, "DepartmentId", "left")
        .join(names.accounts, "AccountId", "left")
        .join(names.subscriptions, "SubscriptionGuid", "left")
        .drop("_rg")
    )


def _org_rollup(records: DataFrame, levels: list[str]) -> DataFrame:
    names = dims.OrgNames(records)
    return rollup_leaf(org_leaf(records, names=names), levels, labels=names.labels())


def rollup_org_four_levels(records: DataFrame) -> DataFrame:
    return _org_rollup(records, ["DepartmentName", "AccountName", "SubscriptionName", "ResourceGroup"])


def rollup_department_account_subscription(records: DataFrame) -> DataFrame:
    return _org_rollup(records, ["DepartmentName", "AccountName", "SubscriptionName"])


def rollup_subscription_resource_group(records: DataFrame) -> DataFrame:
    return _org_rollup(records, ["SubscriptionNameId", "ResourceGroup"])


def cost_by_department_account_month(records: DataFrame) -> DataFrame:
    names = dims.OrgNames(records)
    leaf = org_leaf(records, with_date=True, names=names).withColumn("YearMonth", year_month("Date"))
    return grouped_leaf(leaf, ["DepartmentName", "AccountName", "YearMonth"], labels=names.labels())


def formatted_cost_report(records: DataFrame) -> DataFrame:
    """Department-by-month measures, rounded once after summing (2 decimals, half away from zero)."""
    names = dims.OrgNames(records)
    leaf = org_leaf(records, with_date=True, names=names).withColumn("YearMonth", year_month("Date"))
    report = grouped_leaf(leaf, ["DepartmentName", "YearMonth"], labels=names.labels())
    return report.select(
        "DepartmentName",
        "YearMonth",
        F.round("cost", 2).cast("decimal(38,2)").alias("cost"),
        F.round("quantity", 2).cast("decimal(38,2)").alias("quantity"),
        F.col("records").cast("bigint").alias("records"),
        F.col("instances").cast("bigint").alias("instances"),
    )


def subscription_cost_month_over_month(records: DataFrame) -> DataFrame:
    """Per subscription and calendar month: cost, the previous calendar month's cost and the change.

    A month without records has no row; its successor shows a null previous
    cost. The fact is aggregated to (subscription, month) first, and the
    comparison is an equi-join of that small table with itself shifted by
    one month.
    """
    monthly = records.groupBy("SubscriptionGuid", F.trunc("Date", "month").alias("_month")).agg(
        F.sum("Cost").alias("cost"), F.count(F.lit(1)).alias("records")
    )
    previous = monthly.select(
        "SubscriptionGuid", F.add_months("_month", 1).alias("_month"), F.col("cost").alias("previous_cost")
    )
    joined = monthly.join(previous, ["SubscriptionGuid", "_month"], "left")
    names = dims.latest_subscription_names(records)
    return joined.join(names, "SubscriptionGuid", "left").select(
        "SubscriptionGuid",
        "SubscriptionName",
        year_month("_month").alias("YearMonth"),
        "cost",
        "previous_cost",
        (F.col("cost") - F.col("previous_cost")).cast("decimal(38,22)").alias("change"),
        "records",
    )


def subscription_name_history(records: DataFrame) -> DataFrame:
    return dims.name_history(records, "SubscriptionGuid", "SubscriptionName")


def moved_subscriptions(records: DataFrame) -> DataFrame:
    """(subscription, account) holdings of subscriptions seen under two or more accounts."""
    held = records.groupBy("SubscriptionGuid", "AccountId").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.count(F.lit(1)).alias("records")
    )
    accounts = held.groupBy("SubscriptionGuid").agg(F.count(F.lit(1)).alias("_accounts")).where("_accounts >= 2")
    return held.join(accounts.select("SubscriptionGuid"), "SubscriptionGuid", "left_semi")


# ----------------------------------------------------------------- meters and calendar


def rollup_meter_hierarchy(records: DataFrame) -> DataFrame:
    leaf = record_leaf(records, ["MeterCategory", "MeterSubCategory", "MeterName"]).withColumnRenamed(
        "MeterSubCategory", "MeterSubcategory"
    )
    meters = records.select("MeterCategory", F.col("MeterSubCategory").alias("MeterSubcategory"), "MeterName")
    labels = {c: source_labels(meters, c) for c in ["MeterCategory", "MeterSubcategory", "MeterName"]}
    return rollup_leaf(leaf, ["MeterCategory", "MeterSubcategory", "MeterName"], labels=labels)


def _date_leaf(records: DataFrame) -> DataFrame:
    leaf = record_leaf(records, [], ["Date"])
    cal = calendar_columns("Date")
    return leaf.withColumns({k: cal[k] for k in ("Year", "QuarterName", "MonthName", "WeekName")})


# Calendar labels are generated with one spelling each, so they group as plain values.


def rollup_year_month_date(records: DataFrame) -> DataFrame:
    return rollup_leaf(_date_leaf(records), ["Year", "MonthName", "Date"], text_levels=set())


def rollup_year_quarter_month_date(records: DataFrame) -> DataFrame:
    return rollup_leaf(_date_leaf(records), ["Year", "QuarterName", "MonthName", "Date"], text_levels=set())


def rollup_year_week_date(records: DataFrame) -> DataFrame:
    return rollup_leaf(_date_leaf(records), ["Year", "WeekName", "Date"], text_levels=set())


def reused_meter_ids(records: DataFrame) -> DataFrame:
    """Feed meter ids naming two or more meters (by folded names)."""
    distinct = records.select(
        F.upper("MeterId").alias("MeterId"),
        fold("MeterCategory").alias("_c"),
        fold("MeterSubCategory").alias("_s"),
        fold("MeterName").alias("_n"),
    ).distinct()
    keyed = distinct.select("MeterId", meter_key("_c", "_s", "_n").alias("NewMeterId"))
    return keyed.groupBy("MeterId").agg(F.count_distinct("NewMeterId").alias("meters")).where("meters >= 2")


def top_cost_resources(records: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` resources by cost in each calendar month.

    The ranking keeps only a top-k per month: Spark inserts a partial
    window-group limit before the shuffle, so no task ever sorts all of a
    month's resources.
    """
    per_month = records.groupBy(year_month("Date").alias("YearMonth"), fold("InstanceId").alias("_res")).agg(
        F.sum("Cost").alias("cost"), F.min("InstanceId").alias("InstanceId")
    )
    w = Window.partitionBy("YearMonth").orderBy(F.desc("cost"), F.asc("_res"))
    ranked = per_month.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("YearMonth", "rank", "InstanceId", "cost")


# ----------------------------------------------------------------- drill-through


def storage_cell(records: DataFrame, category: str = "storage", month: str = "2026 M02") -> DataFrame:
    """Records of one (folded meter category, calendar month) cell.

    The month becomes a Date range, which Parquet can push down and prune.
    """
    first, last = _month_range(month)
    return records.where(F.col("Date").between(F.lit(first), F.lit(last))).where(
        fold("MeterCategory") == fold(F.lit(category))
    )


def drill_through_cost(records: DataFrame, category: str = "storage", month: str = "2026 M02") -> DataFrame:
    return storage_cell(records, category, month).select(
        "RecordId",
        "Date",
        "Product",
        F.col("Cost").alias("ExtendedCost"),
        "ConsumedQuantity",
        "UnitOfMeasure",
        "InstanceId",
    )


def drill_through_instances(records: DataFrame, category: str = "storage", month: str = "2026 M02") -> DataFrame:
    return storage_cell(records, category, month).select("InstanceId")


def fact_with_dimensions(records: DataFrame) -> DataFrame:
    """Each fact row with its meter, calendar, organisation and location labels.

    The dimensions are many-to-one on their keys, so the joins keep row count
    and cost; the adaptive planner broadcasts the dimensions that are small at
    run time and shuffles the rest.
    """
    fact = dims.usage_fact(records).withColumn("_loc", fold("Location"))
    meters = dims.meter_dimension(records)
    org = dims.org_dimension(records).select(
        "ResourceGroupId", "DepartmentName", "AccountName", "SubscriptionName", "ResourceGroup"
    )
    locations = dims.location_dimension(records).select(fold("Location").alias("_loc"), F.col("Location").alias("_canon"))
    cal = calendar_columns("Date")
    joined = (
        fact.join(meters, "NewMeterId", "left")
        .join(org, "ResourceGroupId", "left")
        .join(locations, "_loc", "left")
    )
    return joined.select(
        "RecordId",
        "MeterCategory",
        "MeterSubcategory",
        "MeterName",
        cal["Year"].alias("Year"),
        cal["YearMonth"].alias("YearMonth"),
        "DepartmentName",
        "AccountName",
        "SubscriptionName",
        "ResourceGroup",
        F.col("_canon").alias("Location"),
        "Cost",
    )


def model_integrity_check(records: DataFrame, tags: DataFrame) -> DataFrame:
    """One row of integrity counts; all are 0 on a consistent model."""
    fact = dims.usage_fact(records).withColumn("_loc", fold("Location"))
    meters = dims.meter_dimension(records)
    org = dims.org_dimension(records)
    dates = dims.date_dimension(records)
    locations = dims.location_dimension(records)
    tag_dim = dims.tag_dimension(tags)

    def unresolved(name, fact_key, dim, dim_key):
        keys = dim.select(dim_key.alias("_key"))
        return fact.select(F.col(fact_key).alias("_key")).join(keys, "_key", "left_anti").agg(
            F.count(F.lit(1)).alias("value")
        ).select(F.lit(name).alias("metric"), "value")

    def duplicated(dim, key):
        return dim.groupBy(key).count().where("count > 1").agg(F.count(F.lit(1)).alias("value"))

    orphans = tags.select("RecordId").join(records.select("RecordId"), "RecordId", "left_anti").agg(
        F.count(F.lit(1)).alias("value")
    ).select(F.lit("orphan_tags").alias("metric"), "value")
    dup_parts = [
        duplicated(meters, "NewMeterId"),
        duplicated(org, "ResourceGroupId"),
        duplicated(dates, "Date"),
        duplicated(locations, "Location"),
        duplicated(tag_dim, "TagNameValueId"),
    ]
    dups = dup_parts[0]
    for part in dup_parts[1:]:
        dups = dups.unionByName(part)
    dups = dups.agg(F.sum("value").alias("value")).select(F.lit("duplicate_dimension_keys").alias("metric"), "value")
    parts = [
        orphans,
        unresolved("unresolved_meters", "NewMeterId", meters, F.col("NewMeterId")),
        unresolved("unresolved_groups", "ResourceGroupId", org, F.col("ResourceGroupId")),
        unresolved("unresolved_dates", "Date", dates, F.col("Date")),
        unresolved("unresolved_locations", "_loc", locations, fold("Location")),
        dups,
    ]
    metrics = parts[0]
    for part in parts[1:]:
        metrics = metrics.unionByName(part)
    names = [
        "orphan_tags",
        "unresolved_meters",
        "unresolved_groups",
        "unresolved_dates",
        "unresolved_locations",
        "duplicate_dimension_keys",
    ]
    wide = metrics.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


# ----------------------------------------------------------------- tags


def tag_filtered_totals(records: DataFrame, tags: DataFrame, pairs=(("env", "prod"), ("team", "ops"))) -> DataFrame:
    """Measures of records carrying any selected tag, each record once."""
    selected = records_with_tags(records, tags, tag_selection(tags, list(pairs)))
    return selected.agg(*measure_columns())


def untagged_cost(records: DataFrame, tags: DataFrame) -> DataFrame:
    return records_without_tags(records, tags).agg(*measure_columns())


def measures_by_tag_name(records: DataFrame, tags: DataFrame) -> DataFrame:
    leaf = tag_group_leaf(records, tags, {"TagName": "TagName"})
    return grouped_leaf(leaf, ["TagName"])


def measures_by_tag_value(records: DataFrame, tags: DataFrame) -> DataFrame:
    leaf = tag_group_leaf(records, tags, {"TagValue": "TagValue"})
    return grouped_leaf(leaf, ["TagValue"])


def rollup_tag_name_value(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag name and value subtotals; the total row comes from the fact, untagged cost included."""
    leaf = tag_group_leaf(records, tags, {"TagName": "TagName", "TagValue": "TagValue"})
    visible = dims.visible_tags(tags)
    labels = {c: source_labels(visible, c) for c in ["TagName", "TagValue"]}
    by_tag = rollup_leaf(leaf, ["TagName", "TagValue"], labels=labels).where("level > 0")
    total = records.agg(*measure_columns()).select(
        F.lit(0).alias("level"), F.lit(None).cast("string").alias("TagName"), F.lit(None).cast("string").alias("TagValue"), *MEASURES
    )
    return total.unionByName(by_tag)


def cost_by_tag_pair_and_month(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Cost and records per visible tag pair and month, over distinct records."""
    groups = record_groups(tags, {"_name": "TagName", "_value": "TagValue"})
    joined = groups.join(records.select("RecordId", "Cost", "Date"), "RecordId")
    cells = joined.groupBy("_g__name", "_g__value", year_month("Date").alias("YearMonth")).agg(
        F.sum("Cost").alias("cost"), F.count(F.lit(1)).alias("records")
    )
    pairs = dims.visible_tags(tags).groupBy(fold("TagName").alias("_g__name"), fold("TagValue").alias("_g__value")).agg(
        F.min("TagName").alias("TagName"), F.min("TagValue").alias("TagValue")
    )
    return cells.join(pairs, ["_g__name", "_g__value"], "left").select(
        tag_key("_g__name", "_g__value").alias("TagNameValueId"), "YearMonth", "TagName", "TagValue", "cost", "records"
    )


def tag_coverage_by_subscription(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Per subscription, cost with and without visible tags; each record once."""
    tagged_ids = dims.visible_tags(tags).groupBy("RecordId").agg(F.lit(True).alias("_tagged"))
    flagged = records.select("RecordId", "SubscriptionGuid", "Cost").join(tagged_ids, "RecordId", "left")
    zero = F.lit(0).cast("decimal(28,22)")
    sums = flagged.groupBy("SubscriptionGuid").agg(
        F.sum("Cost").alias("cost"),
        F.sum(F.when(F.col("_tagged"), F.col("Cost")).otherwise(zero)).alias("tagged_cost"),
        F.sum(F.when(F.col("_tagged").isNull(), F.col("Cost")).otherwise(zero)).alias("untagged_cost"),
    )
    names = dims.latest_subscription_names(records)
    return sums.join(names, "SubscriptionGuid", "left").select(
        "SubscriptionGuid", "SubscriptionName", "cost", "tagged_cost", "untagged_cost"
    )


def cost_by_meter_category_and_tag(records: DataFrame, tags: DataFrame, tag_name: str = "team") -> DataFrame:
    """Cost per meter category and value of one visible tag name, records with that tag only."""
    team = record_groups(tags, {"TeamValue": "TagValue"}, fold("TagName") == F.lit(tag_name))
    joined = team.join(records.select("RecordId", "MeterCategory", "Cost"), "RecordId")
    cells = joined.groupBy(fold("MeterCategory").alias("_c"), F.col("_g_TeamValue").alias("_v")).agg(
        F.sum("Cost").alias("cost"), F.count(F.lit(1)).alias("records")
    )
    categories = label_table(records, "MeterCategory", "_c")
    values = team.groupBy(F.col("_g_TeamValue").alias("_v")).agg(F.min("TeamValue").alias("TeamValue"))
    return cells.join(categories, "_c", "left").join(values, "_v", "left").select(
        "MeterCategory", "TeamValue", "cost", "records"
    )


def filtered_measures(
    records: DataFrame,
    tags: DataFrame,
    locations=("northvale", "eastmarch"),
    category: str = "virtual machines",
    env_values=("prod", "dev"),
) -> DataFrame:
    """Measures per account (latest names) under ANDed filters with ORed values."""
    kept = records.where(fold("Location").isin(*locations)).where(fold("MeterCategory") == F.lit(category))
    kept = records_with_tags(kept, tags, tag_selection(tags, [("env", v) for v in env_values]))
    leaf = kept.groupBy("AccountId", fold("InstanceId").alias(INSTANCE)).agg(
        F.sum("Cost").alias("cost"), F.sum("ConsumedQuantity").alias("quantity"), F.count(F.lit(1)).alias("records")
    )
    leaf = leaf.join(dims.latest_account_names(records), "AccountId", "left")
    return grouped_leaf(leaf, ["AccountName"])


def tagged_department_month_rollup(records: DataFrame, tags: DataFrame, name: str = "env", value: str = "prod") -> DataFrame:
    """Rollup by latest department, year and month of the records tagged name=value."""
    tagged = records_with_tags(records, tags, tag_selection(tags, [(name, value)]))
    leaf = tagged.groupBy("DepartmentId", "Date", fold("InstanceId").alias(INSTANCE)).agg(
        F.sum("Cost").alias("cost"), F.sum("ConsumedQuantity").alias("quantity"), F.count(F.lit(1)).alias("records")
    )
    departments = dims.latest_department_names(records)
    leaf = leaf.join(departments, "DepartmentId", "left")
    cal = calendar_columns("Date")
    leaf = leaf.withColumns({"Year": cal["Year"], "MonthName": cal["MonthName"]})
    return rollup_leaf(
        leaf, ["DepartmentName", "Year", "MonthName"], text_levels={"DepartmentName"}, measures=["cost", "records", "instances"]
    )


# The questions a report user starts from: attributes to group by and filters.
REPORT_QUESTIONS = [
    (["TagValue", "YearMonth"], {"TagName": ["team", "env"]}),
    (["DepartmentName", "Weekday"], {"Location": ["northvale", "eastmarch"], "Year": [2026]}),
    (["MeterCategory", "SubscriptionNameId"], {"TagName": ["env"], "TagValue": ["prod"]}),
    (["TagName", "UnitOfMeasure"], {"TagValue": ["ops", "prod"], "MeterCategory": ["storage"]}),
]


def answer_report_questions(model: Model, questions=None) -> DataFrame:
    """Answers to questions with two groups each, numbered from 1, in one table."""
    answers = [
        query(model, MEASURES, by, filters).select(
            F.lit(i).alias("question"), F.col(by[0]).cast("string").alias("label1"), F.col(by[1]).cast("string").alias("label2"), *MEASURES
        )
        for i, (by, filters) in enumerate(questions or REPORT_QUESTIONS, 1)
    ]
    return reduce(DataFrame.unionByName, answers)


def meter_rate_changes(records: DataFrame) -> DataFrame:
    """Days on which a meter's set of rates differs from that of its previous day of usage.

    Charges are reduced to one row per meter and day before days are compared.
    """
    names = {"_c": "MeterCategory", "_s": "MeterSubCategory", "_n": "MeterName"}
    daily = records.groupBy(*[fold(c).alias(k) for k, c in names.items()], "Date").agg(
        F.array_sort(F.collect_set("ResourceRate")).alias("rates"), F.sum("Cost").alias("cost"), *[F.min(c).alias(c) for c in names.values()]
    )
    meter = Window.partitionBy(*names)
    before = meter.orderBy("Date")
    compared = daily.select(
        meter_key(*names).alias("NewMeterId"),
        "Date",
        F.min("MeterCategory").over(meter).alias("MeterCategory"),
        F.min("MeterSubCategory").over(meter).alias("MeterSubcategory"),
        F.min("MeterName").over(meter).alias("MeterName"),
        F.lag("Date").over(before).alias("previous_date"),
        F.lag("rates").over(before).alias("previous_rates"),
        "rates",
        F.lag("cost").over(before).alias("previous_cost"),
        "cost",
    )
    return compared.where("rates != previous_rates")


def tag_value_history(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag name and month, the cost of records whose resource had other values of that tag the month before."""
    visible = visible_tags(tags)
    charges = records.select("RecordId", F.trunc("Date", "month").alias("month"), fold("InstanceId").alias("resource"), "Cost")
    carried = (
        visible.select("RecordId", fold("TagName").alias("name"), fold("TagValue").alias("value"))
        .join(charges, "RecordId")
        .groupBy("RecordId", "name", "month", "resource", "Cost")
        .agg(F.array_sort(F.collect_set("value")).alias("values"))
        .groupBy("name", "month", "resource", "values")
        .agg(F.sum("Cost").alias("cost"))
    )
    before = carried.where("resource != ''").groupBy("name", F.add_months("month", 1).alias("month"), "resource").agg(
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("earlier")
    )
    changed = F.col("earlier").isNotNull() & ~F.arrays_overlap("values", "earlier")
    zero = F.lit(0).cast("decimal(38,22)")
    monthly = carried.join(before, ["name", "month", "resource"], "left").groupBy("name", "month").agg(
        F.sum("cost").cast("decimal(38,22)").alias("cost"), F.sum(F.when(changed, F.col("cost")).otherwise(zero)).cast("decimal(38,22)").alias("changed_cost")
    )
    return monthly.join(source_labels(visible, "TagName"), F.col("name") == F.col("_key")).select(
        "TagName",
        calendar_columns("month")["YearMonth"].alias("YearMonth"),
        "cost",
        "changed_cost",
        F.when(F.col("cost") != 0, F.col("changed_cost").cast("double") / F.col("cost").cast("double")).alias("changed_share"),
    )


def charge_back_by_team(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Each department's monthly cost by team, with cost of no team shared in proportion to the teams' own.

    Where the teams' own cost is not above 0, the shared cost keeps a row without a team.
    """
    visible = visible_tags(tags).where(fold("TagName") == "team").select("RecordId", "TagValue")
    teams = visible.groupBy("RecordId").agg(F.min(fold("TagValue")).alias("_key")).where("_key != ''")
    month = Window.partitionBy("DepartmentId", "YearMonth")
    direct = (
        records.select("RecordId", "DepartmentId", calendar_columns("Date")["YearMonth"].alias("YearMonth"), "Cost")
        .join(teams, "RecordId", "left")
        .groupBy("DepartmentId", "YearMonth", "_key")
        .agg(F.sum("Cost").cast("decimal(38,22)").alias("cost"))
        .withColumn("own", F.coalesce(F.sum(F.when(F.col("_key").isNotNull(), F.col("cost"))).over(month), F.lit(0)))
        .withColumn("shared", F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("cost"))).over(month), F.lit(0)).cast("double"))
    )
    zero = F.lit(0).cast("decimal(38,22)")
    spread = F.when(F.col("own") > 0, F.col("shared") * F.col("cost").cast("double") / F.col("own").cast("double")).otherwise(F.lit(0.0))
    charged = direct.where("_key is not null or own <= 0").select(
        "DepartmentId",
        "YearMonth",
        "_key",
        F.when(F.col("_key").isNull(), zero).otherwise(F.col("cost")).alias("direct_cost"),
        F.when(F.col("_key").isNull(), F.col("shared")).otherwise(spread).alias("shared_cost"),
    )
    named = charged.join(source_labels(visible, "TagValue"), "_key", "left").join(dims.latest_department_names(records), "DepartmentId", "left")
    return named.select(
        "DepartmentId",
        "YearMonth",
        F.col("TagValue").alias("team"),
        "DepartmentName",
        "direct_cost",
        "shared_cost",
        (F.col("direct_cost").cast("double") + F.col("shared_cost")).alias("charged_cost"),
    )


def explain_cost_changes(records: DataFrame) -> DataFrame:
    """Each meter's change of cost from month to month, split into a price and a usage effect.

    Charges are reduced to one row per meter, unit and month before months are compared.
    A month without usage has no price, so its whole change counts as usage.
    """
    names = {"_c": "MeterCategory", "_s": "MeterSubCategory", "_n": "MeterName", "_key": "UnitOfMeasure"}
    monthly = records.groupBy(*[fold(c).alias(k) for k, c in names.items()], F.trunc("Date", "month").alias("month")).agg(
        F.sum("Cost").alias("cost"), F.sum("ConsumedQuantity").alias("quantity")
    )
    amounts = ["cost", "quantity"]
    both = monthly.select("*", *[F.lit(None).cast("decimal(38,22)").alias(f"previous_{c}") for c in amounts]).unionByName(
        monthly.select(*names, F.add_months("month", 1).alias("month"), *[F.col(c).alias(f"previous_{c}") for c in amounts]), allowMissingColumns=True
    )
    measures = [*amounts, *[f"previous_{c}" for c in amounts]]
    paired = both.groupBy(*names, "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,22)").alias(c) for c in measures])
    span = records.agg(F.trunc(F.min("Date"), "month").alias("first"), F.trunc(F.max("Date"), "month").alias("last")).first()
    compared = paired.where((F.col("month") > F.lit(span["first"])) & (F.col("month") <= F.lit(span["last"])))
    cost, quantity, cost0, quantity0 = (F.col(c).cast("double") for c in measures)
    used = (F.col("quantity") != 0) & (F.col("previous_quantity") != 0)
    return compared.join(source_labels(records, "UnitOfMeasure"), "_key").select(
        meter_key("_c", "_s", "_n").alias("NewMeterId"),
        "UnitOfMeasure",
        calendar_columns("month")["YearMonth"].alias("YearMonth"),
        "previous_cost",
        "cost",
        F.round(F.when(used, (cost / quantity - cost0 / quantity0) * quantity).otherwise(F.lit(0.0)), 2).alias("price_effect"),
        F.round(F.when(used, (quantity - quantity0) * cost0 / quantity0).otherwise((F.col("cost") - F.col("previous_cost")).cast("double")), 2).alias("usage_effect"),
    )
