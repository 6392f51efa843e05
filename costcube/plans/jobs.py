"""Jobs over a deployment folder of Parquet tables.

Each function takes a session and the folder holding ``usage_records``,
``usage_tags``, ``usage_exports`` and ``export_rows`` and returns a lazy
DataFrame. Jobs that maintain a store write it under the session's shared
checkpoint folder and return a DataFrame that reads the written result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.operators import cleanse, store
from costcube.operators import dimensions as dims
from costcube.operators.model import read_model, write_model
from costcube.operators.model import refresh_model as build_model
from costcube.operators.model import register_sql as register_views
from costcube.plans import loads, reports
from costcube.session import scratch_path
from costcube.sources.tables import read_export_rows, read_table, read_usage_exports, read_usage_records, read_usage_tags


def _records(spark, folder):
    return read_usage_records(spark, folder)


def _tags(spark, folder):
    return read_usage_tags(spark, folder)


def _valid(spark, folder):
    return cleanse.validate_export_rows(read_export_rows(spark, folder))


# ----------------------------------------------------------------- reports on the store

def grand_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grand_totals(_records(spark, folder))


def cost_by_consumed_service(spark, folder):
    return reports.cost_by_consumed_service(_records(spark, folder))


def cost_by_location(spark, folder):
    return reports.cost_by_location(_records(spark, folder))


def quantity_by_unit_of_measure(spark, folder):
    return reports.quantity_by_unit_of_measure(_records(spark, folder))


def cost_by_resource_name(spark, folder):
    return reports.cost_by_resource_name(_records(spark, folder))


def daily_cost_by_subscription(spark, folder):
    return reports.daily_cost_by_subscription(_records(spark, folder))


def distinct_instances_by_subscription(spark, folder):
    return reports.distinct_instances_by_subscription(_records(spark, folder))


def resource_count_by_month(spark, folder):
    return reports.resource_count_by_month(_records(spark, folder))


def cost_by_meter_category_month(spark, folder):
    return reports.cost_by_meter_category_month(_records(spark, folder))


def cost_by_department_account_month(spark, folder):
    return reports.cost_by_department_account_month(_records(spark, folder))


def formatted_cost_report(spark, folder):
    return reports.formatted_cost_report(_records(spark, folder))


def rollup_org_four_levels(spark, folder):
    return reports.rollup_org_four_levels(_records(spark, folder))


def rollup_department_account_subscription(spark, folder):
    return reports.rollup_department_account_subscription(_records(spark, folder))


def rollup_subscription_resource_group(spark, folder):
    return reports.rollup_subscription_resource_group(_records(spark, folder))


def rollup_meter_hierarchy(spark, folder):
    return reports.rollup_meter_hierarchy(_records(spark, folder))


def rollup_year_month_date(spark, folder):
    return reports.rollup_year_month_date(_records(spark, folder))


def rollup_year_quarter_month_date(spark, folder):
    return reports.rollup_year_quarter_month_date(_records(spark, folder))


def rollup_year_week_date(spark, folder):
    return reports.rollup_year_week_date(_records(spark, folder))


def subscription_cost_month_over_month(spark, folder):
    return reports.subscription_cost_month_over_month(_records(spark, folder))


def subscription_name_history(spark, folder):
    return reports.subscription_name_history(_records(spark, folder))


def moved_subscriptions(spark, folder):
    return reports.moved_subscriptions(_records(spark, folder))


def reused_meter_ids(spark, folder):
    return reports.reused_meter_ids(_records(spark, folder))


def top_cost_resources(spark, folder):
    return reports.top_cost_resources(_records(spark, folder))


def drill_through_cost(spark, folder):
    return reports.drill_through_cost(_records(spark, folder))


def drill_through_instances(spark, folder):
    return reports.drill_through_instances(_records(spark, folder))


def fact_with_dimensions(spark, folder):
    return reports.fact_with_dimensions(_records(spark, folder))


def model_integrity_check(spark, folder):
    return reports.model_integrity_check(_records(spark, folder), _tags(spark, folder))


def tag_filtered_totals(spark, folder):
    return reports.tag_filtered_totals(_records(spark, folder), _tags(spark, folder))


def untagged_cost(spark, folder):
    return reports.untagged_cost(_records(spark, folder), _tags(spark, folder))


def measures_by_tag_name(spark, folder):
    return reports.measures_by_tag_name(_records(spark, folder), _tags(spark, folder))


def measures_by_tag_value(spark, folder):
    return reports.measures_by_tag_value(_records(spark, folder), _tags(spark, folder))


def rollup_tag_name_value(spark, folder):
    return reports.rollup_tag_name_value(_records(spark, folder), _tags(spark, folder))


def cost_by_tag_pair_and_month(spark, folder):
    return reports.cost_by_tag_pair_and_month(_records(spark, folder), _tags(spark, folder))


def tag_coverage_by_subscription(spark, folder):
    return reports.tag_coverage_by_subscription(_records(spark, folder), _tags(spark, folder))


def cost_by_meter_category_and_tag(spark, folder):
    return reports.cost_by_meter_category_and_tag(_records(spark, folder), _tags(spark, folder))


def filtered_measures(spark, folder):
    return reports.filtered_measures(_records(spark, folder), _tags(spark, folder))


def tagged_department_month_rollup(spark, folder):
    return reports.tagged_department_month_rollup(_records(spark, folder), _tags(spark, folder))


# ----------------------------------------------------------------- dimensions

def usage_fact(spark, folder):
    return dims.usage_fact(_records(spark, folder))


def meter_dimension(spark, folder):
    return dims.meter_dimension(_records(spark, folder))


def date_dimension(spark, folder):
    return dims.date_dimension(_records(spark, folder))


def org_dimension(spark, folder):
    return dims.org_dimension(_records(spark, folder))


def location_dimension(spark, folder):
    return dims.location_dimension(_records(spark, folder))


def tag_dimension(spark, folder):
    return dims.tag_dimension(_tags(spark, folder))


def tag_bridge(spark, folder):
    return dims.tag_bridge(_tags(spark, folder))


def latest_department_names(spark, folder):
    return dims.latest_department_names(_records(spark, folder))


def latest_account_names(spark, folder):
    return dims.latest_account_names(_records(spark, folder))


def latest_subscription_names(spark, folder):
    return dims.latest_subscription_names(_records(spark, folder))


def canonical_resource_groups(spark, folder):
    return dims.canonical_resource_groups(_records(spark, folder))


# ----------------------------------------------------------------- export rows

def validate_export_rows(spark, folder):
    return _valid(spark, folder)


def quarantine_export_rows(spark, folder):
    return cleanse.quarantine_export_rows(read_export_rows(spark, folder))


def normalize_tags(spark, folder):
    return loads.normalize_tags(_valid(spark, folder))


def explode_export_tags(spark, folder):
    return loads.explode_export_tags(_valid(spark, folder))


def assign_record_ids(spark, folder, export_id: int = 9000017):
    return loads.assign_record_ids(_valid(spark, folder).where(F.col("export_id") == export_id))


def profile_max_lengths(spark, folder):
    return loads.profile_max_lengths(read_export_rows(spark, folder))


def load_window(spark, folder, todays=(dt.date(2026, 3, 30), dt.date(2026, 4, 13), dt.date(2026, 5, 2))):
    return loads.load_windows(_records(spark, folder), list(todays))


def month_slices(spark, folder):
    return loads.month_slices(read_usage_exports(spark, folder), _valid(spark, folder))


def reconcile_counts(spark, folder):
    return loads.reconcile_counts(read_usage_exports(spark, folder), read_export_rows(spark, folder), _valid(spark, folder))


def late_arrivals_by_date(spark, folder):
    return loads.late_arrivals_by_date(read_usage_exports(spark, folder), _valid(spark, folder))


def date_source_export(spark, folder):
    return loads.date_source_export(read_usage_exports(spark, folder), _valid(spark, folder))


def restatement_delta_by_date(spark, folder):
    records = _records(spark, folder)
    store_rows = store.nest_tags(records, _tags(spark, folder))
    after = loads.restated_store(store_rows, read_usage_exports(spark, folder), _valid(spark, folder))
    return loads.restatement_delta_by_date(records, after)


# ----------------------------------------------------------------- store maintenance

def _initial_store(spark, folder, purpose: str) -> tuple[str, str]:
    work = scratch_path(spark, purpose)
    path = f"{work}/store"
    store.create_store(_records(spark, folder), _tags(spark, folder), path)
    return work, path


def restate_date_range(
    spark, folder, date_from: dt.date = dt.date(2026, 3, 26), date_to: dt.date = dt.date(2026, 3, 29), export_id: int = 9000001
):
    """Replace the stored records of one inclusive range by one export's staged rows."""
    work, path = _initial_store(spark, folder, "restate")
    staged = _valid(spark, folder).where(F.col("export_id") == export_id)
    store.commit_range(spark, path, staged, date_from, date_to)
    return store.read_store(spark, path).select(*store.STORE_COLUMNS)


def daily_usage_load(spark, folder, today: dt.date = dt.date(2026, 4, 13), months_back: int = 0):
    """The daily load of the given store from all landed exports; rejected lines are quarantined."""
    work, path = _initial_store(spark, folder, "daily-load")
    result = loads.run_daily_load(
        spark, path, read_usage_exports(spark, folder), read_export_rows(spark, folder), today, work, months_back, allow_rejects=True
    )
    return result["store"]


def refresh_model(spark, folder):
    """Rebuild and write the seven model tables; returns the row count of each."""
    work = scratch_path(spark, "model")
    model = build_model(_records(spark, folder), _tags(spark, folder))
    write_model(model, f"{work}/model")
    parts = [
        spark.read.parquet(f"{work}/model/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name in model.tables()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compact_records(spark, folder, target_file_bytes: int = 1 << 20):
    """Write the store, then skip, reorganise or rebuild each month."""
    work = scratch_path(spark, "compact")
    path = f"{work}/store"
    store.create_store(_records(spark, folder), _tags(spark, folder), path)
    return store.compact_store(spark, path, target_file_bytes)


def register_sql(spark, folder):
    """Register the SQL functions and views, then answer a question through SQL."""
    register_views(spark, _records(spark, folder), _tags(spark, folder))
    return spark.sql(
        """
        SELECT m.MeterCategory, d.YearMonth, sum(f.Cost) AS cost, count(*) AS records,
               count(DISTINCT fold(f.InstanceId)) AS instances,
               count(DISTINCT resource_name(f.InstanceId)) AS resource_names
        FROM usage_fact f
        JOIN meter_dimension m ON m.NewMeterId = f.NewMeterId
        JOIN date_dimension d ON d.Date = f.Date
        GROUP BY m.MeterCategory, d.YearMonth
        """
    )


def answer_report_questions(spark, folder):
    """Four report questions answered on the written model."""
    path = f"{scratch_path(spark, 'questions')}/model"
    write_model(build_model(_records(spark, folder), _tags(spark, folder)), path)
    return reports.answer_report_questions(read_model(spark, path))


def meter_rate_changes(spark, folder):
    return reports.meter_rate_changes(_records(spark, folder).unionByName(read_table(spark, folder, "archive_records"), allowMissingColumns=True))


def tag_value_history(spark, folder):
    records = _records(spark, folder).unionByName(read_table(spark, folder, "archive_records"), allowMissingColumns=True)
    return reports.tag_value_history(records, _tags(spark, folder).unionByName(read_table(spark, folder, "archive_tags")))


def charge_back_by_team(spark, folder):
    return reports.charge_back_by_team(_records(spark, folder), _tags(spark, folder))


def explain_cost_changes(spark, folder):
    return reports.explain_cost_changes(_records(spark, folder).unionByName(read_table(spark, folder, "archive_records"), allowMissingColumns=True))
