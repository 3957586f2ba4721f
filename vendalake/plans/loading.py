"""Lake loading jobs: the all-or-nothing load, the quarantine load, full refresh, resumable
load, day-partition backfill, the change-feed merge, and the layout checks.

A job works on the lake table that its ``table`` names. Without a name it makes a table of its
own under the shared folder (see ``vendalake.session``), filled with the rows of
``lake_sales``. It returns what the job's result is: the monthly report read back from the
lake, or the table's rows afterwards.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.operators import changes, cleaning, reports
from vendalake.plans.sqlparts import LOADABLE_SQL, SILVER_SQL, label_sql, ratio_sql
from vendalake.session import job_folder, shared_folder, unique_table_name
from vendalake.sources import lake
from vendalake.sources.tables import read_changes, read_extract, read_lake_rows, read_table

log = logging.getLogger(__name__)

NAMESPACE = "sales_lake"


def open_lake(spark: SparkSession, job: str, seed: DataFrame | None = None, table: str | None = None) -> tuple[str, str]:
    """The lake table and the folder for one job run: ``(table, folder)``.

    An existing ``table`` is used as it is. Without one, a namespace and a partitioned table
    are created under the shared folder and filled with ``seed`` rows.
    """
    folder = job_folder(spark, job)
    if table is not None:
        return table, folder
    namespace = unique_table_name(NAMESPACE)
    table = f"{namespace}.{job}"
    lake.create_lake_table(spark, table, namespace_location=f"{folder}/namespace")
    if seed is not None:
        lake.table_append(seed.select(*schema.LAKE_COLUMNS), table, enforce=False)
    return table, folder


def load_silver(
    spark: SparkSession, bronze: DataFrame, table: str, on: _dt.date | str | None = None
) -> int:
    """Append every silver row to the lake, refusing the whole load on any contract breach."""
    rows = cleaning.to_lake_rows(cleaning.silver_sales(bronze), on)
    written = lake.table_append(rows, table, enforce=True)
    log.info("appended %s rows to %s", written, table)
    return written


def load_sales_lake(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None, table: str | None = None, extract: str = "checked_sales"
) -> DataFrame:
    """All-or-nothing load of an extract's silver rows into the lake, then the monthly report read from the lake.

    The extract is the one of the source that checks its sales, since a single incomplete sale
    stops the load.

    Raises ``ContractViolation`` (and leaves the table as it was) when any silver row is not
    loadable.
    """
    table, _ = open_lake(spark, "load_sales_lake", read_lake_rows(spark, source_dir), table)
    load_silver(spark, read_table(spark, source_dir, extract, schema.EXTRACT_DDL), table, on)
    return reports.monthly_sales(lake.lake_scan(spark, table))


def checked_silver(bronze: DataFrame, on: _dt.date | str | None = None) -> DataFrame:
    """Silver rows with the load's columns, the raw date text and the contract rules they break (``reasons``)."""
    return cleaning.stamp_load_columns(cleaning.silver_with_raw_date(bronze), on).withColumn("reasons", schema.broken_rules())


def quarantine_load(
    spark: SparkSession,
    bronze: DataFrame,
    table: str,
    folder: str,
    on: _dt.date | str | None = None,
) -> tuple[int, int]:
    """Append loadable silver rows; set the others aside. Returns ``(appended, quarantined)``.

    ``<folder>/quarantine`` gets every other silver row whole, with its raw date text and its broken rules, so that it
    can be repaired; ``<folder>/counts`` gets one row with the two counts. Silver is computed once
    and checkpointed to the shared folder, so both writes use the same rows.
    """
    shared_folder(spark)
    silver = checked_silver(bronze, on).checkpoint(eager=True)
    silver.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
    quarantined = spark.read.parquet(f"{folder}/quarantine").count()
    appended = lake.table_append(silver.where(F.size("reasons") == 0), table, enforce=True)
    counts = spark.createDataFrame([(appended, quarantined)], "appended BIGINT, quarantined BIGINT")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{folder}/counts")
    log.info("appended %s rows to %s, quarantined %s", appended, table, quarantined)
    return appended, quarantined


def load_sales_lake_quarantine(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None, table: str | None = None
) -> DataFrame:
    """Load the loadable silver rows, quarantine the rest, return the monthly report of the lake."""
    table, folder = open_lake(spark, "load_sales_lake_quarantine", read_lake_rows(spark, source_dir), table)
    quarantine_load(spark, read_extract(spark, source_dir), table, folder, on)
    return reports.monthly_sales(lake.lake_scan(spark, table))


_LAKE_AFTER_LOAD_SQL = (
    "WITH silver AS (" + SILVER_SQL + "),\n"
    "lake AS (SELECT sale_year, sale_month, amount, quantity FROM lake_sales UNION ALL "
    "SELECT CAST(year(sale_date) AS INTEGER), CAST(month(sale_date) AS INTEGER), amount, quantity "
    f"FROM silver WHERE {LOADABLE_SQL})\n"
)

LOAD_SALES_LAKE_QUARANTINE_SQL = (
    _LAKE_AFTER_LOAD_SQL
    + "SELECT " + label_sql("sale_year", "sale_month") + " AS year_month, "
    "CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, "
    + ratio_sql("sum(amount)", "sum(quantity)") + " AS avg_ticket "
    "FROM lake GROUP BY sale_year, sale_month ORDER BY sale_year DESC, sale_month DESC"
)


def loadable_lake_rows(bronze: DataFrame, on: _dt.date | str | None = None) -> DataFrame:
    """Loadable silver rows shaped as lake rows."""
    rows = cleaning.to_lake_rows(cleaning.silver_sales(bronze), on)
    return rows.where(schema.is_loadable())


_LOADABLE_LAKE_ROWS_SQL = (
    "WITH silver AS (" + SILVER_SQL + ")\n"
    "SELECT sale_id, sale_date, product_id, customer_id, quantity, unit_price, amount, seller_id, region, "
    "current_date AS processed_on, CAST(year(sale_date) AS INTEGER) AS sale_year, "
    "CAST(month(sale_date) AS INTEGER) AS sale_month, CAST(day(sale_date) AS INTEGER) AS sale_day "
    f"FROM silver WHERE {LOADABLE_SQL}"
)


def full_refresh_lake(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None, table: str | None = None
) -> DataFrame:
    """Replace the lake's contents with the loadable silver rows; a rerun leaves the same table."""
    table, _ = open_lake(spark, "full_refresh_lake", table=table)  # what a lake held before would go anyway
    lake.replace_table(loadable_lake_rows(read_extract(spark, source_dir), on), table)
    return lake.lake_scan(spark, table)


FULL_REFRESH_LAKE_SQL = _LOADABLE_LAKE_ROWS_SQL


def lake_partition_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write loadable silver rows partitioned by year/month/day; count rows per folder."""
    path = f"{job_folder(spark, 'lake_partition_layout')}/lake"
    folders = dict(zip(schema.PARTITION_COLUMNS, ("year", "month", "day")))
    rows = loadable_lake_rows(read_extract(spark, source_dir)).withColumnsRenamed(folders)
    lake.partitioned_write(rows, path, tuple(folders.values()), mode="errorifexists")
    return lake.partition_layout(spark, path, tuple(folders.values()))


LAKE_PARTITION_LAYOUT_SQL = (
    "SELECT sale_year, sale_month, sale_day, count(*) AS rows FROM (" + _LOADABLE_LAKE_ROWS_SQL + ") t GROUP BY ALL"
)


def sorted_lake_write(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None
) -> DataFrame:
    """Write loadable silver rows partitioned, ordered inside each file by the partition keys
    and sale id, and read them back."""
    path = f"{job_folder(spark, 'sorted_lake_write')}/lake"
    lake.sorted_write(loadable_lake_rows(read_extract(spark, source_dir), on), path, mode="errorifexists")
    return lake.read_lake_path(spark, path)


SORTED_LAKE_WRITE_SQL = _LOADABLE_LAKE_ROWS_SQL


def reload_day_partitions(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None, table: str | None = None
) -> DataFrame:
    """Backfill: replace only the day partitions the loadable silver rows touch."""
    table, _ = open_lake(spark, "reload_day_partitions", read_lake_rows(spark, source_dir), table)
    lake.overwrite_partitions(loadable_lake_rows(read_extract(spark, source_dir), on), table)
    return lake.lake_scan(spark, table)


RELOAD_DAY_PARTITIONS_SQL = (
    "WITH s AS (" + _LOADABLE_LAKE_ROWS_SQL + ")\n"
    "SELECT * FROM lake_sales WHERE sale_date NOT IN (SELECT sale_date FROM s) UNION ALL SELECT * FROM s"
)


def apply_sale_changes(
    spark: SparkSession, source_dir: str, on: _dt.date | str | None = None, table: str | None = None
) -> DataFrame:
    """Merge the change feed into the lake table and return the table afterwards.

    Only the day partitions holding changed sales (before or after the change) are
    rewritten; days that end up empty are dropped. Rejected events are written next to the
    table and logged.
    """
    table, folder = open_lake(spark, "apply_sale_changes", read_lake_rows(spark, source_dir), table)
    merge_into_lake(spark, table, read_changes(spark, source_dir), f"{folder}/rejected", on)
    return lake.lake_scan(spark, table)


def merge_into_lake(
    spark: SparkSession,
    table: str,
    feed: DataFrame,
    rejected_path: str,
    on: _dt.date | str | None = None,
) -> int:
    """Upsert a change feed into the lake table; return the number of rejected events.

    The feed's last event per sale is computed once and checkpointed, since both the
    rejected-events report and the merge read it.
    """
    shared_folder(spark)
    last = changes.last_events(feed).checkpoint(eager=True)
    upserts = changes.upsert_rows(last, on)
    accepted = upserts.where(F.size("reasons") == 0).select(*schema.LAKE_COLUMNS)
    rejected = upserts.where(F.size("reasons") > 0).select(
        "change_id", "sale_id", "op", "changed_at", "reasons"
    )
    rejected.write.mode("overwrite").parquet(rejected_path)
    rewrite_sales(spark, table, last.select("sale_id"), accepted)
    n_rejected = spark.read.parquet(rejected_path).count()
    log.info("merged change feed into %s; %s events rejected", table, n_rejected)
    return n_rejected


def rewrite_sales(
    spark: SparkSession,
    table: str,
    touched: DataFrame,
    replacements: DataFrame,
    search_days: DataFrame | None = None,
) -> None:
    """Replace every lake row of the ``touched`` sale ids by ``replacements`` (lake rows; a
    touched sale without a replacement is removed), rewriting only the day partitions that
    held or will hold those sales. Days left without rows are dropped.

    ``search_days`` lists the days that may hold the touched sales, and only those are searched for
    them; without it the whole lake is. The touched days are overwritten while they are read: Spark
    puts the new files in place when all are written. Running it again with the same inputs leaves the
    same table, so a retried step is harmless.
    """
    shared_folder(spark)
    current = lake.lake_scan(spark, table)
    touched = touched.select("sale_id").distinct().checkpoint(eager=True)
    parts = schema.PARTITION_COLUMNS
    searched = current if search_days is None else current.where(lake.days_filter(search_days))
    held = searched.join(touched, "sale_id", "left_semi").select(*parts)
    days = held.unionByName(replacements.select(*parts)).distinct()
    # Aliases give the stored list columns of its own, so that it can be joined with the lake again.
    days = days.select(*[F.col(c).alias(c) for c in parts]).checkpoint(eager=True)
    # Only the touched day folders are read (a partition filter over a calendar-bounded list).
    kept = current.where(lake.days_filter(days)).join(touched, "sale_id", "left_anti")
    rewritten = kept.unionByName(replacements.select(*schema.LAKE_COLUMNS))
    emptied = days.join(rewritten.select(*parts).distinct(), parts, "left_anti").checkpoint(eager=True)
    lake.overwrite_partitions(rewritten, table)
    lake.drop_days(spark, table, emptied)


_LAST_EVENT_SQL = (
    "SELECT * FROM (SELECT *, upper(op) AS uop, row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) AS rn "
    "FROM legacy_sale_changes) t WHERE rn = 1"
)

APPLY_SALE_CHANGES_SQL = (
    "WITH last AS (" + _LAST_EVENT_SQL + "),\n"
    "new_rows AS (SELECT sale_id, CASE WHEN length(sale_date) = 10 AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND substr(sale_date, 1, 4) <> '0000' THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date, "
    "product_id, customer_id, quantity, unit_price, amount, seller_id, region FROM last WHERE uop IN ('I', 'U'))\n"
    "SELECT * FROM lake_sales WHERE sale_id NOT IN (SELECT sale_id FROM last) UNION ALL "
    "SELECT sale_id, sale_date, product_id, customer_id, quantity, unit_price, amount, seller_id, region, current_date, "
    "CAST(year(sale_date) AS INTEGER), CAST(month(sale_date) AS INTEGER), CAST(day(sale_date) AS INTEGER) "
    f"FROM new_rows WHERE {LOADABLE_SQL}"
)


def resume_interrupted_load(
    spark: SparkSession,
    source_dir: str,
    on: _dt.date | str | None = None,
    folder: str | None = None,
    stop_after_units: int | None = None,
) -> DataFrame:
    """Quarantine load that can be stopped and run again until it finishes.

    See :func:`resumable_load`. ``folder`` names the job's folder so that a rerun finds the
    previous attempt's progress; ``stop_after_units`` stops the run after that many units
    of work (to exercise restarts).
    """
    return resumable_load(
        spark,
        read_extract(spark, source_dir),
        read_lake_rows(spark, source_dir),
        folder or job_folder(spark, "resume_interrupted_load"),
        on if on is not None else _dt.date.today(),
        stop_after_units,
    )


class LoadInterrupted(RuntimeError):
    """The resumable load stopped before finishing, on request."""


def resumable_load(
    spark: SparkSession,
    bronze: DataFrame,
    previous: DataFrame | None,
    folder: str,
    on: _dt.date | str,
    stop_after_units: int | None = None,
) -> DataFrame:
    """Load loadable silver rows into the lake in units of one sale month, recording each
    step in a progress log, so that a rerun after a stop skips what is done.

    ``previous`` fills the table when the job first starts (None leaves it as it is). Silver
    rows are staged once under the job folder, the quarantine as well. Before any month is
    written, the current rows of every day the load touches are copied to
    ``<folder>/before`` (partitioned by year and month) and the copy is recorded; each month
    is then rewritten from its part of that copy plus its new rows. Redoing a month that
    was written but not recorded therefore gives the same table, and the job never reads
    back rows it wrote itself. Returns the table's rows afterwards.
    """
    on = on if isinstance(on, _dt.date) else _dt.date.fromisoformat(on)
    # An external table over the job folder, so that a restarted driver with a fresh
    # catalog finds the rows the earlier attempt committed.
    table = f"{NAMESPACE}_{hashlib.sha1(folder.encode()).hexdigest()[:16]}.sales"
    lake.create_lake_table(spark, table, f"{folder}/table", namespace_location=f"{folder}/namespace")
    progress_path = f"{folder}/progress"
    done = _finished_units(spark, progress_path)
    if "seed" in done:
        lake.recover_partitions(spark, table)

    staged_path = f"{folder}/staged"
    if "staged" not in done:
        checked_silver(bronze, on).write.mode("overwrite").partitionBy("sale_year", "sale_month").parquet(staged_path)
        _record(spark, progress_path, "staged")
    staged = spark.read.parquet(staged_path)
    if "quarantine" not in done:
        staged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
        _record(spark, progress_path, "quarantine")
    if "seed" not in done:
        if previous is not None:
            lake.replace_table(previous.select(*schema.LAKE_COLUMNS), table)
        _record(spark, progress_path, "seed")

    loadable = staged.where(F.size("reasons") == 0).drop("reasons").select(*schema.LAKE_COLUMNS)
    parts = schema.PARTITION_COLUMNS
    before_path = f"{folder}/before"
    if "before" not in done:
        # Taken before any month is written: the current rows of every day the load touches.
        days = loadable.select(*parts).distinct()
        held = lake.lake_scan(spark, table).where(lake.days_filter(days))
        held.write.mode("overwrite").partitionBy("sale_year", "sale_month").parquet(before_path)
        _record(spark, progress_path, "before")
    before = spark.read.schema(schema.LAKE_DDL).parquet(before_path).select(*schema.LAKE_COLUMNS)
    months = [
        (r.sale_year, r.sale_month)
        for r in loadable.select("sale_year", "sale_month").distinct().orderBy("sale_year", "sale_month").collect()
    ]
    units_run = 0
    for year, month in months:
        unit = f"month={year}-{month}"
        if unit in done:
            continue
        if stop_after_units is not None and units_run >= stop_after_units:
            raise LoadInterrupted(f"stopped before {unit}")
        in_month = (F.col("sale_year") == year) & (F.col("sale_month") == month)
        lake.overwrite_partitions(before.where(in_month).unionByName(loadable.where(in_month)), table)
        _record(spark, progress_path, unit)
        units_run += 1
    return lake.lake_scan(spark, table)


def _finished_units(spark: SparkSession, path: str) -> set[str]:
    """Units recorded in the progress log; none before the first unit is recorded."""
    try:
        return {r.unit for r in spark.read.schema("unit STRING, at TIMESTAMP").json(path).collect()}
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise


def _record(spark: SparkSession, path: str, unit: str) -> None:
    spark.createDataFrame([(unit,)], "unit STRING").withColumn("at", F.current_timestamp()).coalesce(1).write.mode(
        "append"
    ).json(path)


RESUME_INTERRUPTED_LOAD_SQL = (
    "SELECT * FROM lake_sales UNION ALL SELECT * FROM (" + _LOADABLE_LAKE_ROWS_SQL + ") t"
)
