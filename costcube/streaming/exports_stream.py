"""Apply landed exports to the store as a stream, one export per trigger.

The stream source is the folder where the manifest of each landed export
appears (one small file per export, in landing order). Each micro-batch
validates that export's lines (rejects go to a quarantine table), cuts its
whole range into month slices, and restates the store's touched months. The
streaming checkpoint is the only progress state: after a stop, a restart
continues with the next unapplied export. A batch that is re-run after a
crash re-applies the same export, which leaves the store as it was, so no
export ever counts twice. There is no watermark and no de-duplication: late
and repeated lines are kept as the exports state them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costcube.operators import cleanse, store

log = logging.getLogger(__name__)

#: A manifest may be this much older than the newest one and still count.
NO_LIMIT = "100000000d"

MANIFEST_SCHEMA = (
    "export_id bigint, range_from date, range_to date, landed_at timestamp, file_name string, "
    "preamble string, header array<string>"
)


def quarantine_path(work_path: str) -> str:
    return f"{work_path}/quarantine"


def read_quarantine(spark: SparkSession, work_path: str) -> DataFrame:
    """Lines that the stream has rejected so far, each once: ``batch, export_id, line_no, reasons``."""
    schema = "export_id long, line_no long, reasons array<string>, batch long"
    path = quarantine_path(work_path)
    return spark.read.schema(schema).parquet(path) if store.exists(spark, path) else spark.createDataFrame([], schema)


def apply_exports(
    spark: SparkSession, exports: DataFrame, export_rows: DataFrame, store_path: str, work_path: str, batch_id: int
) -> list[str]:
    """Restate the store with a batch of exports, in landed order; returns touched months.

    The rejected lines of a batch have a folder of their own in the quarantine. A batch that runs
    again after a stop replaces it, so no line is listed twice.
    """
    ids = [r["export_id"] for r in exports.select("export_id").collect()]
    if not ids:
        return []
    store.finish_overwrites(spark, store_path)
    checked_path = f"{work_path}/checked/batch={batch_id}"
    cleanse.check_export_rows(export_rows.where(F.col("export_id").isin(ids))).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    valid = cleanse.split_checked_rows(checked, f"{quarantine_path(work_path)}/batch={batch_id}", allow_rejects=True)
    _, months = store.apply_exports(spark, store_path, store.export_slices(exports), valid)
    log.info("applied exports %s, rewrote months %s", ids, months)
    return months


def run_export_stream(
    spark: SparkSession,
    manifest_dir: str,
    export_rows: DataFrame,
    store_path: str,
    checkpoint_path: str,
    work_path: str,
) -> StreamingQuery:
    """Process every export that has landed so far, one per trigger, then stop."""
    manifests = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("maxFileAge", NO_LIMIT)
        .parquet(manifest_dir)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_exports(spark, batch, export_rows, store_path, work_path, batch_id)

    query = (
        manifests.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
