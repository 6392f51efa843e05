import datetime as dt
from decimal import Decimal

from costcube.operators import dimensions as dims
from costcube.plans import reports
from tests.helpers import record, records_df, tags_df


def tag_fixture(spark):
    recs = records_df(spark, [
        record(RecordId="r1", Cost=10, InstanceId="i1"),
        record(RecordId="r2", Cost=20, InstanceId="I1"),
        record(RecordId="r3", Cost=40, InstanceId="i3"),
        record(RecordId="r4", Cost=80, InstanceId=""),
        record(RecordId="r5", Cost=160, InstanceId="i5"),
    ])
    tags = tags_df(spark, [
        ("r1", "env", "prod"), ("r1", "team", "a"), ("r2", "Env", "PROD"),
        ("r3", "env", "dev"), ("r3", "team", "dev"), ("r5", "hidden-x", "1"),
    ])
    return recs, tags


def test_tag_rollup_never_double_counts(spark):
    recs, tags = tag_fixture(spark)
    rows = {(r["level"], r["TagName"], r["TagValue"]): r for r in reports.rollup_tag_name_value(recs, tags).collect()}
    assert rows[(0, None, None)]["cost"] == Decimal(310)
    assert rows[(1, "Env", None)]["cost"] == Decimal(70)
    assert rows[(1, "team", None)]["cost"] == Decimal(50)
    assert rows[(2, "Env", "PROD")]["cost"] == Decimal(30)
    assert rows[(0, None, None)]["instances"] == 4
    assert all(name is None or not name.lower().startswith("hidden-") for (_, name, _) in rows)


def test_tag_filter_counts_each_record_once(spark):
    recs, tags = tag_fixture(spark)
    r = reports.tag_filtered_totals(recs, tags, (("env", "prod"), ("team", "a"))).first()
    assert r["cost"] == Decimal(30) and r["records"] == 2


def test_tag_value_groups_count_record_once(spark):
    recs, tags = tag_fixture(spark)
    by_value = {r["TagValue"]: r["cost"] for r in reports.measures_by_tag_value(recs, tags).collect()}
    assert by_value["dev"] == Decimal(40)
    assert by_value["PROD"] == Decimal(30)


def test_untagged_plus_tagged_is_total(spark):
    recs, tags = tag_fixture(spark)
    untagged = reports.untagged_cost(recs, tags).first()["cost"]
    cover = {r["SubscriptionGuid"]: r for r in reports.tag_coverage_by_subscription(recs, tags).collect()}
    assert untagged == Decimal(240)
    row = cover[""]
    assert row["tagged_cost"] + row["untagged_cost"] == row["cost"] == Decimal(310)


def test_visible_tags(spark):
    tags = tags_df(spark, [("r", n, "v") for n in ["hidden-x", "Hidden-X", "link:a", "hidden", "linked"]])
    assert sorted(r["TagName"] for r in dims.visible_tags(tags).collect()) == ["hidden", "linked"]


def test_latest_subscription_name(spark):
    recs = records_df(spark, [
        record(RecordId="a", SubscriptionGuid="G", SubscriptionName="Zeta", Date=dt.date(2026, 1, 1)),
        record(RecordId="b", SubscriptionGuid="G", SubscriptionName="Mid", Date=dt.date(2026, 1, 3)),
        record(RecordId="c", SubscriptionGuid="G", SubscriptionName="Alpha", Date=dt.date(2026, 1, 2)),
        record(RecordId="d", SubscriptionGuid="H", SubscriptionName="b", Date=dt.date(2026, 1, 2)),
        record(RecordId="e", SubscriptionGuid="H", SubscriptionName="a ", Date=dt.date(2026, 1, 2)),
        record(RecordId="f", SubscriptionGuid="H", SubscriptionName="A", Date=dt.date(2026, 1, 1)),
    ])
    names = {r["SubscriptionGuid"]: r["SubscriptionName"] for r in dims.latest_subscription_names(recs).collect()}
    assert names == {"G": "Mid", "H": "A"}


def test_canonical_spellings(spark):
    recs = records_df(spark, [
        record(RecordId=str(i), Location=loc, ResourceGroup=rg)
        for i, (loc, rg) in enumerate([("eastus", "rg-web"), ("EastUS", "RG-WEB"), ("EASTUS", "rg-web "), ("west", "rg-db")])
    ])
    assert sorted(r["Location"] for r in dims.location_dimension(recs).collect()) == ["EASTUS", "west"]
    groups = sorted(r["ResourceGroup"] for r in dims.canonical_resource_groups(recs).collect())
    assert groups == ["RG-WEB", "rg-db"]


def test_meter_dimension_ignores_meter_id(spark):
    recs = records_df(spark, [
        record(RecordId="a", MeterId="M1", MeterCategory="Storage", MeterSubCategory="Blob", MeterName="LRS"),
        record(RecordId="b", MeterId="M1", MeterCategory="Storage", MeterSubCategory="Blob", MeterName="GRS"),
        record(RecordId="c", MeterId="M2", MeterCategory="storage ", MeterSubCategory="BLOB", MeterName="lrs"),
    ])
    meters = dims.meter_dimension(recs).collect()
    assert len(meters) == 2
    assert reports.reused_meter_ids(recs).collect()[0]["meters"] == 2


def test_org_dimension_keeps_moved_subscription_paths(spark):
    recs = records_df(spark, [
        record(RecordId="a", SubscriptionGuid="G", AccountId=1, AccountName="One", SubscriptionName="S", Date=dt.date(2026, 1, 1)),
        record(RecordId="b", SubscriptionGuid="G", AccountId=2, AccountName="Two", SubscriptionName="S2", Date=dt.date(2026, 2, 1)),
    ])
    org = dims.org_dimension(recs).collect()
    assert sorted(r["AccountId"] for r in org) == [1, 2]
    assert {r["SubscriptionName"] for r in org} == {"S2"}
    assert len(reports.moved_subscriptions(recs).collect()) == 2


def test_rollup_children_sum_to_parent(spark, data_dir):
    from costcube.sources.tables import read_usage_records

    recs = read_usage_records(spark, f"{data_dir}/sf0.001")
    rows = reports.rollup_org_four_levels(recs).collect()
    total = [r for r in rows if r["level"] == 0][0]
    for level in (1, 2, 3, 4):
        part = [r for r in rows if r["level"] == level]
        assert sum(r["cost"] for r in part) == total["cost"]
        assert sum(r["records"] for r in part) == total["records"]
