"""What a daily load keeps beside the store, so that a stopped one can go on.

``<store>.loads/<run date>`` holds the window that the first run for that date chose, and a folder
for each run: its stage, written in attempts, and a mark once its months are in the
store. A load that is run again for the same date finds them whatever its work folder is.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.operators import store

log = logging.getLogger(__name__)

COMMITTED = "_COMMITTED"


def load_path(store_path: str, today: dt.date) -> str:
    return f"{store_path.rstrip('/')}.loads/{today}"


def kept_window(spark: SparkSession, store_path: str, today: dt.date, months_back: int) -> tuple[dt.date, dt.date]:
    """The window of the first load for this date; the store's last date may have moved since."""
    name = "window-"
    for folder in store.subfolders(spark, load_path(store_path, today)):
        if folder.startswith(name):
            date_from, _, date_to = folder.removeprefix(name).partition("..")
            return dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    window = store.load_window(store.read_store(spark, store_path), today, months_back)
    target, files = store.hadoop_path(spark, f"{load_path(store_path, today)}/{name}{window[0]}..{window[1]}")
    files.mkdirs(target)
    return window


def open_run(spark: SparkSession, store_path: str, today: dt.date) -> str:
    """The folder of the run that stopped before its months were in the store, or else of a new one."""
    path = load_path(store_path, today)
    runs = [name for name in store.subfolders(spark, path) if name.startswith("run-")]
    if runs and not store.exists(spark, f"{path}/{runs[-1]}/{COMMITTED}"):
        return f"{path}/{runs[-1]}"
    return f"{path}/run-{len(runs):04d}"


def restart_date(staged: DataFrame, rows: DataFrame) -> dt.date | None:
    """The first date to stage again after a stop; None if nothing was staged.

    The last staged date may be there in part. Tasks need not end in order and exports may
    have landed since, so an earlier date is staged again too if an export has other lines on it now.
    """
    per_date = lambda table, name: table.groupBy("export_id", "Date").agg(F.count(F.lit(1)).alias(name))
    both = per_date(rows, "n").join(per_date(staged, "n_staged"), ["export_id", "Date"], "full")
    last = F.max(F.when(F.col("n_staged").isNotNull(), F.col("Date")))
    return both.agg(F.when(last.isNotNull(), F.least(last, F.min(F.when(~F.col("n").eqNullSafe(F.col("n_staged")), F.col("Date"))))).alias("d")).first()["d"]


def stage(spark: SparkSession, run_path: str, rows: DataFrame, check) -> DataFrame:
    """The checked ``rows`` of a run, going on from what a stopped attempt has staged.

    ``check`` turns landed lines into checked ones; dates that were staged in full are
    not checked again.
    """
    attempts = [name for name in store.subfolders(spark, run_path) if name.startswith("stage-")]
    checked = check(rows)
    last = f"{run_path}/{attempts[-1]}" if attempts else None
    if last and store.exists(spark, f"{last}/_SUCCESS"):
        staged = spark.read.schema(checked.schema).parquet(last)
        if restart_date(staged, rows) == staged.agg(F.max("Date")).first()[0]:
            return staged
    if last:
        staged = spark.read.schema(checked.schema).parquet(last)
        restart = restart_date(staged, rows)
        log.warning("a load stopped while staging; it goes on from %s", restart or "the start")
        if restart:
            checked = staged.where(F.col("Date") < F.lit(restart)).unionByName(check(rows.where(F.col("Date") >= F.lit(restart))))
    path = f"{run_path}/stage-{len(attempts):04d}"
    log.info("staged %d lines", store.stage_usage(checked, path))
    return spark.read.schema(checked.schema).parquet(path)


def mark_committed(spark: SparkSession, run_path: str) -> None:
    store.write_marker(spark, f"{run_path}/{COMMITTED}")
