from decimal import Decimal

from costcube.functions.keys import fold
from costcube.operators.model import drill_through, query, refresh_model, register_sql
from costcube.plans import reports
from costcube.sources.tables import read_usage_records, read_usage_tags


def _by_key(rows, keys):
    return {tuple(str(r[k]).rstrip().lower() for k in keys): (r["cost"], r["records"], r["instances"]) for r in rows}


def test_query_matches_named_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records, tags = read_usage_records(spark, folder), read_usage_tags(spark, folder)
    model = refresh_model(records, tags)
    got = query(model, by=["MeterCategory", "YearMonth"]).collect()
    expected = reports.cost_by_meter_category_month(records).collect()
    assert _by_key(got, ["MeterCategory", "YearMonth"]) == _by_key(expected, ["MeterCategory", "YearMonth"])


def test_query_tag_filter_counts_records_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records, tags = read_usage_records(spark, folder), read_usage_tags(spark, folder)
    model = refresh_model(records, tags)
    total = query(model, filters={"TagName": ["env"], "TagValue": ["prod"]}).first()
    expected = reports.tag_filtered_totals(records, tags, (("env", "prod"),)).first()
    assert (total["cost"], total["records"], total["instances"]) == (expected["cost"], expected["records"], expected["instances"])
    everything = query(model).first()
    assert everything["cost"] == reports.grand_totals(records).first()["cost"]


def test_drill_through_sums_to_cell(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records, tags = read_usage_records(spark, folder), read_usage_tags(spark, folder)
    model = refresh_model(records, tags)
    cell = query(model, by=["DepartmentName"], filters={"Year": [2026]}).collect()
    rows = drill_through(model, {"Year": [2026]}).collect()
    assert sum(r["ExtendedCost"] for r in rows) == sum(r["cost"] for r in cell)


def test_sql_functions_and_views(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = register_sql(spark, read_usage_records(spark, folder), read_usage_tags(spark, folder))
    assert "usage_fact" in names and len(names) == 11
    row = spark.sql("SELECT meter_key('storage', 'blob', 'lrs data stored') AS m, tag_key('Env', 'PROD ') AS t, resource_name('a/b/c') AS r").first()
    assert (row["m"], row["t"], row["r"]) == ("A2C7F3AF-58CF-688D-56A0-B2D7F81C1A09", "4ED93636-B4E2-0D03-C075-3A9160D0BF91", "c")
    n = spark.sql("SELECT count(*) FROM usage_fact f JOIN org_dimension o USING (ResourceGroupId)").first()[0]
    assert n == spark.table("usage_fact").count()
