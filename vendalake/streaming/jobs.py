"""Streaming jobs over the extract and the change feed.

Every job reads its source as a stream with a declared schema, keeps per-key state in
Spark's checkpointed state store, and writes each micro-batch through ``foreachBatch`` into
sinks that are idempotent per batch id: a batch that is replayed after a failure overwrites
exactly what its first attempt wrote. Together with the checkpoint, a stop and restart
neither loses nor doubles rows, and the final result does not depend on arrival order or
batching.

Each job is built as a :class:`StreamJob`. ``run_available()`` processes everything
available and stops (``trigger(availableNow=True)``, how a scheduled incremental run
works); ``start(trigger)`` returns the running query, e.g. with a processing-time trigger
for a job that runs continuously.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.functions.dates import add_date_parts, strict_iso_date
from vendalake.operators import changes, cleaning
from vendalake.plans.loading import rewrite_sales
from vendalake.session import job_folder
from vendalake.sources import lake, sale_index
from vendalake.sources.tables import read_lake_rows, stream_path
from vendalake.streaming import daily
from vendalake.streaming.state import best_per_key, rocksdb_state

log = logging.getLogger(__name__)

# A sale id's surviving pull: the earliest extraction, then the silver order.
PULL_ORDER = ["extracted_at"] + cleaning.SURVIVOR_ORDER + ["raw_sale_date"]
PULL_COLUMNS = schema.EXTRACT_COLUMNS + ["raw_sale_date"]


def extract_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract at ``path`` read as a stream with its declared schema."""
    reader = spark.readStream.schema(schema.EXTRACT_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def changes_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` read as a stream with its declared schema."""
    reader = spark.readStream.schema(schema.CHANGES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def surviving_pulls(stream: DataFrame, with_days: bool = False) -> DataFrame:
    """Per sale id, the surviving pull so far (earliest ``extracted_at``), dates parsed; ``with_days``
    adds the dates of all its pulls as ``seen``."""
    parsed = cleaning.parse_sale_date(stream, keep_raw="raw_sale_date")
    return best_per_key(parsed, "sale_id", PULL_ORDER, PULL_COLUMNS, seen=F.col("sale_date") if with_days else None)


def seen_days(batch: DataFrame) -> DataFrame:
    """The day partitions that any version of the batch's sales ever belonged to."""
    dates = batch.select(F.explode("seen").alias("sale_date")).distinct()
    return add_date_parts(dates).select(*schema.PARTITION_COLUMNS)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_versions(spark: SparkSession, path: str, ddl: str, key: str | list[str]) -> DataFrame:
    """The latest written version of every key in a versions folder."""
    keys = [key] if isinstance(key, str) else key
    versions = spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(path)
    return cleaning.dedup_by_key(versions, keys, [F.col("batch_id").desc()]).drop("batch_id")


def _empty_versions(spark: SparkSession, path: str, ddl: str) -> None:
    spark.createDataFrame([], f"{ddl}, batch_id BIGINT").write.mode("ignore").partitionBy("batch_id").parquet(path)


@dataclass
class StreamJob:
    """A streaming job ready to start: its update stream, the folder holding its checkpoint
    and sinks, the micro-batch handler and a reader of its current result."""

    updates: DataFrame
    folder: str
    handle: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Start the query; ``trigger`` as for ``DataStreamWriter.trigger`` (for example
        ``{"processingTime": "1 minute"}`` to run continuously)."""
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.handle)
            .trigger(**(trigger or {"availableNow": True}))
        )
        with rocksdb_state(self.updates.sparkSession):
            return writer.start()

    def run_available(self) -> DataFrame:
        """Process everything available now, stop, and return the result."""
        self.start({"availableNow": True}).awaitTermination()
        return self.result()


def daily_sales_job(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Daily sale count and revenue, kept up to date while the extract streams in.

    Each sale id counts once, by its surviving pull. Every micro-batch folds the changed
    survivors into the daily table incrementally (see ``vendalake.streaming.daily``); the
    result is the daily table after the latest batch.
    """
    folder = folder or job_folder(spark, "stream_daily_sales")
    daily.initialise(spark, folder)
    stream = extract_stream(spark, stream_path(source_dir, "legacy_sales"), max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily.apply_batch(spark, folder, batch, batch_id)

    return StreamJob(surviving_pulls(stream), folder, handle, lambda: daily.current_daily(spark, folder))


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run :func:`daily_sales_job` over everything available and return the daily report."""
    return daily_sales_job(spark, source_dir, folder, max_files_per_trigger).run_available()


def open_stream_lake(
    spark: SparkSession, folder: str, job: str, seed: DataFrame | None = None
) -> tuple[str, str]:
    """The lake table that a streaming job keeps under ``folder``, and the index of its first rows.

    The table is external over ``<folder>/table`` with a name derived from the folder, so a
    restarted driver (with a fresh catalog) finds the rows committed before the stop. On
    the first start the table is filled with ``seed`` (a replace, so a start that stopped
    half way can simply run again) and the index is built; the index's presence marks a
    finished start. Returns ``(table, index_path)``.
    """
    table = f"sales_lake_{hashlib.sha1(folder.encode()).hexdigest()[:16]}.{job}"
    index_path = f"{folder}/sale_index"
    lake.create_lake_table(spark, table, f"{folder}/table", namespace_location=f"{folder}/namespace")
    if sale_index.index_exists(spark, index_path):
        lake.recover_partitions(spark, table)
    else:
        if seed is not None:
            lake.replace_table(seed.select(*schema.LAKE_COLUMNS), table)
        sale_index.build_index(lake.lake_scan(spark, table), index_path)
    return table, index_path


def _run_date(spark: SparkSession, on: _dt.date | str | None) -> _dt.date:
    if on is None:
        return spark.range(1).select(F.current_date()).first()[0]
    return on if isinstance(on, _dt.date) else _dt.date.fromisoformat(on)


#: A quarantined sale: its whole row as it would have been loaded, its raw date text and the rules it breaks.
QUARANTINE_DDL = f"{schema.LAKE_DDL}, extracted_at TIMESTAMP_NTZ, raw_sale_date STRING, reasons ARRAY<STRING>"


def quarantined_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales that an ingest job under ``folder`` holds in quarantine now.

    Each batch records a version of every sale it touched, so that a sale that was loaded later is
    no longer among them.
    """
    return latest_versions(spark, f"{folder}/quarantine", QUARANTINE_DDL, "sale_id").where(F.size("reasons") > 0)


def lake_ingest_job(
    spark: SparkSession,
    source_dir: str,
    on: _dt.date | str | None = None,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Continuously load the extract into a partitioned lake table, one row per sale id.

    When a better pull of a sale arrives, the sale's lake row is replaced (only its day
    partitions are rewritten); a survivor that breaks the contract is removed from the lake
    and quarantined with its reasons (see :func:`quarantined_sales`). The job's result is the lake table's rows.
    """
    folder = folder or job_folder(spark, "stream_lake_ingest")
    on = _run_date(spark, on)
    table, _ = open_stream_lake(spark, folder, "stream_lake_ingest")
    quarantine_path = f"{folder}/quarantine"
    _empty_versions(spark, quarantine_path, QUARANTINE_DDL)
    stream = extract_stream(spark, stream_path(source_dir, "legacy_sales"), max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = cleaning.stamp_load_columns(batch.drop("seen"), on).withColumn("reasons", schema.broken_rules())
        try:
            # Of a loadable sale the quarantine gets the id only, which ends an earlier stay there.
            refused = F.size("reasons") > 0
            details = [F.when(refused, F.col(c)).alias(c) for c in rows.columns if c not in ("sale_id", "reasons")]
            write_version(rows.select("sale_id", *details, "reasons"), quarantine_path, batch_id)
            accepted = rows.where(~refused).select(*schema.LAKE_COLUMNS)
            rewrite_sales(spark, table, rows.select("sale_id"), accepted, seen_days(batch))
        finally:
            batch.unpersist()

    return StreamJob(surviving_pulls(stream, with_days=True), folder, handle, lambda: lake.lake_scan(spark, table))


def stream_lake_ingest(
    spark: SparkSession,
    source_dir: str,
    on: _dt.date | str | None = None,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run :func:`lake_ingest_job` over everything available and return the lake's rows."""
    return lake_ingest_job(spark, source_dir, on, folder, max_files_per_trigger).run_available()


def change_upsert_job(
    spark: SparkSession,
    source_dir: str,
    on: _dt.date | str | None = None,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Apply the change feed to the lake table as events arrive.

    The state store keeps each sale's last event (greatest ``changed_at``, then
    ``change_id``), so an older event arriving late never overrides a newer one, and a
    redelivered event changes nothing. Each batch rewrites the days of the sales whose last
    event changed: those of its events, from the state, and those of the rows that the table
    started with, from an index written once. Events whose row breaks the contract are written to ``rejected``.
    The job's result is the lake table's rows.
    """
    folder = folder or job_folder(spark, "stream_change_upsert")
    on = _run_date(spark, on)
    table, index_path = open_stream_lake(
        spark, folder, "stream_change_upsert", read_lake_rows(spark, source_dir)
    )
    rejected_path = f"{folder}/rejected"
    events = changes.normalize_ops(
        changes_stream(spark, stream_path(source_dir, "legacy_sale_changes"), max_files_per_trigger)
    )
    last = best_per_key(
        events, "sale_id", ["changed_at", "change_id"], events.columns, descending=True, seen=strict_iso_date("sale_date")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upserts = changes.upsert_rows(batch, on)
        try:
            rejected = upserts.where(F.size("reasons") > 0).select(
                "change_id", "sale_id", "op", "changed_at", "reasons"
            )
            write_version(rejected, rejected_path, batch_id)
            accepted = upserts.where(F.size("reasons") == 0).select(*schema.LAKE_COLUMNS)
            held = seen_days(batch).unionByName(sale_index.lookup_days(spark, index_path, batch))
            rewrite_sales(spark, table, batch.select("sale_id"), accepted, held)
        finally:
            batch.unpersist()

    return StreamJob(last, folder, handle, lambda: lake.lake_scan(spark, table))


def stream_change_upsert(
    spark: SparkSession,
    source_dir: str,
    on: _dt.date | str | None = None,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run :func:`change_upsert_job` over everything available and return the lake's rows."""
    return change_upsert_job(spark, source_dir, on, folder, max_files_per_trigger).run_available()


WINDOW_DDL = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, rows BIGINT, revenue DECIMAL(20,2)"


def windowed_revenue_job(
    spark: SparkSession,
    source_dir: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamJob:
    """Rows and revenue pulled per hour of ``extracted_at`` over the streamed extract.

    The watermark trails the latest extraction time seen by ``lateness``. A row is never
    dropped while it is within ``lateness``; a row whose window ended before the watermark
    of the previous micro-batch is dropped (with chained stateful steps Spark compares late
    rows against the previous batch's watermark). Exact copies of a row seen within the
    watermark are dropped too. Windows are updated as rows arrive; the result is the latest
    version of each window.
    """
    folder = folder or job_folder(spark, "stream_windowed_revenue")
    windows_path = f"{folder}/windows"
    _empty_versions(spark, windows_path, WINDOW_DDL)
    stream = extract_stream(spark, stream_path(source_dir, "legacy_sales"), max_files_per_trigger)
    # Watermarks need a time-zone-aware timestamp; the session time zone maps it back.
    hourly = (
        stream.withColumn("_pulled_at", F.col("extracted_at").cast("timestamp"))
        .withWatermark("_pulled_at", lateness)
        .dropDuplicatesWithinWatermark(schema.EXTRACT_COLUMNS)
        .groupBy(F.window("_pulled_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").try_cast("decimal(20,2)").alias("revenue"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "rows",
            "revenue",
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, windows_path, batch_id)

    return StreamJob(
        hourly,
        folder,
        handle,
        lambda: latest_versions(spark, windows_path, WINDOW_DDL, "window_start").orderBy("window_start"),
    )


def stream_windowed_revenue_watermark(
    spark: SparkSession,
    source_dir: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run :func:`windowed_revenue_job` over everything available and return the windows."""
    return windowed_revenue_job(spark, source_dir, lateness, window, folder, max_files_per_trigger).run_available()
