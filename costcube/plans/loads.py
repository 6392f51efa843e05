"""Loading exports into the store: validation, slicing, restatement, audits.

Landed exports are described by a manifest (``usage_exports``: id, restated
range, landing time, file name, preamble and header) and their lines
(``export_rows``). A load validates the lines, cuts each export's range into
calendar-month slices, and restates the store slice by slice; the audits
(slice counts, late arrivals, per-date sources, before/after deltas) explain
what a load did.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.functions.keys import record_key
from costcube.operators import cleanse, load_journal, store
from costcube.operators.model import refresh_model, write_model
from costcube.schema import FEED_FIELDS, PROFILED_TEXT_FIELDS, STORE_COLUMNS
from costcube.sources.usage_csv import read_usage_csv, with_export_ids

log = logging.getLogger(__name__)


def utc_date(ts) -> "F.Column":
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def assign_record_ids(valid_rows: DataFrame) -> DataFrame:
    """A reproducible, unique GUID per staged line; identical lines stay separate charges."""
    return valid_rows.select("export_id", "line_no", record_key("export_id", "line_no").alias("RecordId"))


def normalize_tags(valid_rows: DataFrame) -> DataFrame:
    return valid_rows.select("export_id", "line_no", "Tags")


def explode_export_tags(valid_rows: DataFrame) -> DataFrame:
    return cleanse.explode_tags(valid_rows, ["export_id", "line_no"])


def profile_max_lengths(export_rows: DataFrame) -> DataFrame:
    """Longest text per export and field, over all lines as landed (before any repair)."""
    return cleanse.profile_max_lengths(export_rows, ["export_id"], PROFILED_TEXT_FIELDS)


def load_windows(records: DataFrame, todays, months_backs=(0, 9)) -> DataFrame:
    """Load windows for several run dates, on the store and on an empty store.

    One aggregate (the store's last date) feeds every row; the parameter rows
    are generated from it, so no join is needed.
    """
    params = [(t, False, 0) for t in todays] + [(t, True, m) for t in todays for m in months_backs]
    last = records.agg(F.max("Date").alias("_max"))
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("today"), F.lit(empty).alias("store_empty"), F.lit(m).alias("months_back"))
            for t, empty, m in params
        ]
    )
    exploded = last.select("_max", F.inline(rows))
    max_date = F.when(F.col("store_empty"), F.lit(None).cast("date")).otherwise(F.col("_max"))
    date_from, date_to = store.load_window_bounds(max_date, F.col("today"), F.col("months_back"))
    return exploded.select(
        "today", "store_empty", F.col("months_back").cast("int"), date_from.alias("date_from"), date_to.alias("date_to")
    )


def month_slices(exports: DataFrame, valid_rows: DataFrame) -> DataFrame:
    counted = store.rows_per_slice(store.export_slices(exports), valid_rows)
    return counted.select("export_id", "slice_from", "slice_to", "row_count", (F.col("row_count") > 0).alias("committed"))


def reconcile_counts(exports: DataFrame, export_rows: DataFrame, valid_rows: DataFrame, warn: bool = True) -> DataFrame:
    reconciled = store.reconcile_slices(store.export_slices(exports), export_rows, valid_rows)
    if warn:
        store.warn_mismatches(reconciled)
    return reconciled


def late_arrivals_by_date(exports: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Per (date, export covering it): valid rows and cost of that day, and days after the date it landed."""
    days = exports.select(
        "export_id", "landed_at", F.explode(F.sequence("range_from", "range_to")).alias("Date")
    )
    per_day = valid_rows.groupBy("export_id", "Date").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.sum("Cost").cast("decimal(38,22)").alias("cost")
    )
    joined = days.join(per_day, ["export_id", "Date"], "left")
    return joined.select(
        "Date",
        "export_id",
        F.datediff(utc_date("landed_at"), F.col("Date")).cast("int").alias("days_after"),
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        "cost",
    )


def date_source_export(exports: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Every date inside an export range with the export whose rows the store keeps for it."""
    sources = store.date_sources(store.rows_per_slice(store.export_slices(exports), valid_rows))
    dates = exports.select(F.explode(F.sequence("range_from", "range_to")).alias("Date")).distinct()
    return dates.join(sources, "Date", "left").select("Date", "export_id")


def restated_store(store_rows: DataFrame, exports: DataFrame, valid_rows: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """The store after applying every export in landed order (optionally within a window)."""
    sources = store.date_sources(store.rows_per_slice(store.export_slices(exports, date_from, date_to), valid_rows))
    return store.restate(store_rows, valid_rows, sources)


def restatement_delta_by_date(records: DataFrame, after: DataFrame) -> DataFrame:
    """Per date, cost and records before and after the exports, and whether they changed."""
    def per_date(df, suffix):
        return df.groupBy("Date").agg(
            F.sum("Cost").cast("decimal(38,22)").alias(f"cost_{suffix}"), F.count(F.lit(1)).alias(f"records_{suffix}")
        )

    joined = per_date(records, "before").join(per_date(after, "after"), "Date", "full")
    zero = F.lit(0).cast("decimal(38,22)")
    return joined.select(
        "Date",
        "cost_before",
        "cost_after",
        F.coalesce("records_before", F.lit(0)).cast("bigint").alias("records_before"),
        F.coalesce("records_after", F.lit(0)).cast("bigint").alias("records_after"),
        (
            (F.coalesce("cost_before", zero) != F.coalesce("cost_after", zero))
            | (F.coalesce("records_before", F.lit(0)) != F.coalesce("records_after", F.lit(0)))
        ).alias("changed"),
    )


def stage_usage_files(spark: SparkSession, paths, manifest: DataFrame, date_from: dt.date, date_to: dt.date, work_path: str) -> DataFrame:
    """Stage landed files for a date window: their valid lines dated in it, repaired and typed, each with its export_id.

    Lines dated outside the window are dropped before any repair or rule; those without a
    date are rejected. Rejected lines go to ``work_path/quarantine`` with their file, line
    and reasons. The stage is written to ``work_path/stage`` and counted.
    """
    rows = read_usage_csv(spark, paths)
    dated = cleanse.filter_date_range(rows, date_from, date_to, undated=True)
    # The quarantine names files, the stage exports.
    checked = cleanse.check_export_rows(with_export_ids(dated.withColumn("file", F.col("source_file")), manifest))
    checked.write.parquet(f"{work_path}/checked")
    valid = cleanse.split_checked_rows(spark.read.parquet(f"{work_path}/checked"), f"{work_path}/quarantine", allow_rejects=True)
    log.info("staged %d lines", store.stage_usage(valid.select("export_id", *FEED_FIELDS, "Tags"), f"{work_path}/stage"))
    return spark.read.parquet(f"{work_path}/stage")


def compare_rejects(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Lines that the stream or the batch rejects, and whether each did; reasons are the stream's where it has any."""
    keys = ["export_id", "line_no"]
    joined = streamed.select(*keys, F.col("reasons").alias("_streamed")).join(batch.select(*keys, F.col("reasons").alias("_batch")), keys, "full")
    return joined.select(
        *keys,
        F.col("_streamed").isNotNull().alias("stream_rejected"),
        F.col("_batch").isNotNull().alias("batch_rejected"),
        F.coalesce("_streamed", "_batch").alias("reasons"),
    )


def resume_stage(staged: DataFrame, reloaded: DataFrame, slice_from: dt.date, slice_to: dt.date) -> DataFrame:
    """The stage of one month slice after a stopped attempt is resumed.

    The last staged day may be incomplete, so its rows are dropped and every
    row from that day through the end of the slice is reloaded; an empty stage
    reloads the whole slice. Rows before the stop are kept once and none is
    doubled. The commit that follows must still use the original slice range
    (``slice_from``..``slice_to``), not the resumed one, or the rows staged
    before the stop would never be committed.
    """
    last = staged.agg(F.max("Date").alias("m")).first()["m"]
    restart = last if last is not None else slice_from
    kept = staged.where(F.col("Date") < F.lit(restart))
    fresh = reloaded.where(F.col("Date").between(F.lit(restart), F.lit(slice_to)))
    return kept.unionByName(fresh.select(*kept.columns))


def resume_load(
    spark: SparkSession, store_path: str, staged: DataFrame, reloaded: DataFrame, slice_from: dt.date, slice_to: dt.date, work_path: str
) -> DataFrame:
    """Finish a stopped load of one month slice: resume its stage, then commit the whole slice. Returns the stage."""
    resume_stage(staged, reloaded, slice_from, slice_to).write.parquet(f"{work_path}/stage")
    resumed = spark.read.parquet(f"{work_path}/stage")
    store.commit_range(spark, store_path, resumed, slice_from, slice_to)
    return resumed


def run_daily_load(
    spark: SparkSession,
    store_path: str,
    exports: DataFrame,
    export_rows: DataFrame,
    today: dt.date,
    work_path: str,
    months_back: int = 0,
    allow_rejects: bool = False,
) -> dict:
    """The daily incremental load of an existing store.

    1. the window comes from the store's last date and ``today``;
    2. export rows dated inside it are checked once into a stage; rejects fail
       the load, or go to ``work_path/quarantine`` with ``allow_rejects``;
    3. each export's range, clipped to the window, is cut into month slices, whose
       staged rows are counted;
    4. the per-date sources restate the store, rewriting only touched months;
    5. rows read, staged and found in the store are reconciled (mismatches warn);
    6. the seven model tables are rebuilt and the store's compaction is reported.

    A load that stopped is run again in the same way, with any ``work_path``. It
    completes a stopped overwrite, keeps the window of the first run for ``today`` and
    what was staged, and commits the original slices. Once it is through, running it again
    on the same inputs gives the same store: new record ids derive from export and
    line, and replacement is by whole slices.
    """
    store.finish_overwrites(spark, store_path)
    date_from, date_to = load_journal.kept_window(spark, store_path, today, months_back)
    run_path = load_journal.open_run(spark, store_path, today)
    log.info("load window %s .. %s", date_from, date_to)
    rows = cleanse.filter_date_range(export_rows, date_from, date_to)
    checked = load_journal.stage(spark, run_path, rows, cleanse.check_export_rows)
    staged = cleanse.split_checked_rows(checked, f"{work_path}/quarantine", allow_rejects)
    slices = store.export_slices(exports, date_from, date_to)
    sources, months = store.apply_exports(spark, store_path, slices, staged)
    load_journal.mark_committed(spark, run_path)
    reconciled = store.reconcile_slices(slices, checked, staged)
    mismatches = store.warn_mismatches(reconciled)
    final = store.read_store(spark, store_path)
    stored = store.reconcile_store(sources, staged, store.only_months(final, months))
    lost = store.warn_lost_rows(stored)
    model = refresh_model(final.drop(store.MONTH), store.unnest_tags(final))
    write_model(model, f"{work_path}/model")
    compaction = store.compact_store(spark, store_path)
    return {
        "window": (date_from, date_to),
        "months": months,
        "mismatches": mismatches,
        "reconciled": reconciled,
        "stored": stored,
        "lost": lost,
        "compaction": compaction,
        "store": store.read_store(spark, store_path).select(*STORE_COLUMNS),
    }
