"""Plan checks: jobs stay in the JVM and push their filters to the scan."""

import pytest

from costcube.plans import jobs

READ_ONLY_JOBS = [
    "grand_totals", "rollup_org_four_levels", "rollup_meter_hierarchy", "rollup_year_week_date",
    "rollup_tag_name_value", "measures_by_tag_value", "cost_by_tag_pair_and_month", "top_cost_resources",
    "fact_with_dimensions", "validate_export_rows", "quarantine_export_rows", "date_source_export",
    "late_arrivals_by_date", "reconcile_counts", "org_dimension", "tag_bridge", "model_integrity_check",
]


def _plan(df):
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_drill_through_pushes_date_range_to_scan(spark, data_dir):
    plan = _plan(jobs.drill_through_cost(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(Date,2026-02-01)" in plan and "LessThanOrEqual(Date,2026-02-28)" in plan


def test_top_k_limits_before_shuffle(spark, data_dir):
    plan = _plan(jobs.top_cost_resources(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.cost_by_location(spark, f"{data_dir}/sf0.001"))
    schema = [line for line in plan.split("\n") if line.startswith("ReadSchema:")][0]
    assert schema == "ReadSchema: struct<ConsumedQuantity:decimal(28,16),Cost:decimal(28,22),InstanceId:string,Location:string>"
