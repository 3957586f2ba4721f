"""The legacy table's change feed: fold it to the latest state of each sale, find events that
do not fit the lake, and merge it into lake rows.

Events are delivered at least once; copies share a ``change_id`` and are identical. The last
event of a sale is the one with the greatest ``changed_at``, ties broken by the greatest
``change_id``, so the fold does not depend on arrival order, and copies collapse on their own.
Plan: one shuffle on ``sale_id`` with a partial top-1 ahead of it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.functions.dates import add_date_parts, strict_iso_date
from vendalake.functions.money import TOTAL
from vendalake.operators.cleaning import dedup_by_key, processing_date

UPSERT_OPS = ("I", "U")


def normalize_ops(changes: DataFrame) -> DataFrame:
    """Upper-case the operation code (the source sometimes sends ``u`` for ``U``)."""
    return changes.withColumn("op", F.upper("op"))


def last_events(changes: DataFrame) -> DataFrame:
    """The last event of every sale id the feed touches, deletes included."""
    order = [F.col("changed_at").desc(), F.col("change_id").desc()]
    return dedup_by_key(normalize_ops(changes), ["sale_id"], order)


def latest_sale_state(changes: DataFrame) -> DataFrame:
    """Current state of each sale whose last event is an insert or update."""
    last = last_events(changes).where(F.col("op").isin(*UPSERT_OPS))
    return last.select(
        "sale_id",
        strict_iso_date("sale_date").alias("sale_date"),
        *schema.SALE_COLUMNS[2:],
        F.col("changed_at").alias("last_changed_at"),
    )


def sale_version_history(changes: DataFrame) -> DataFrame:
    """Every version of each sale with the time it was valid: from its event to the sale's next one.

    An event delivered twice counts once. A delete has no row; it ends the version before it. The
    version that still holds has ``valid_to`` NULL.
    """
    events = normalize_ops(changes).dropDuplicates(["change_id"])
    in_order = Window.partitionBy("sale_id").orderBy("changed_at", "change_id")
    is_version = F.col("op").isin(*UPSERT_OPS)
    return (
        events.withColumn("valid_to", F.lead("changed_at").over(in_order))
        .withColumn("version", F.count_if(is_version).over(in_order).cast("int"))
        .where(is_version)
        .select(
            "change_id", "sale_id", "version", strict_iso_date("sale_date").alias("sale_date"), *schema.SALE_COLUMNS[2:],
            F.col("changed_at").alias("valid_from"), "valid_to",
        )
    )


def revenue_as_known(changes: DataFrame) -> DataFrame:
    """Sales and revenue of each sale month as they were known at the end of every calendar month.

    ``as_of`` runs over the last days of the months that the feed covers. ``change`` is the
    difference from the ``as_of`` before, so a sale month's changes add up to its revenue. A month
    whose last known sale goes has one more row, with no sales. Sales without a date are left out.

    A version adds its amount at the end of the month it came in, and takes it away at the end of the
    month it was replaced in. These steps are summed by month before anything is put in order.
    """
    versions = sale_version_history(changes).where("sale_date IS NOT NULL")
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast(TOTAL)
    step = lambda when, sales, revenue: F.struct(
        F.last_day(F.col(when).cast("date")).alias("as_of"), F.lit(sales).alias("sales"), revenue.cast(TOTAL).alias("revenue")
    )
    steps = versions.select(
        F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"),
        F.explode(F.array(step("valid_from", 1, amount), step("valid_to", -1, -amount))).alias("step"),
    ).select("sale_year", "sale_month", "step.*").where("as_of IS NOT NULL")
    month = ["sale_year", "sale_month"]
    totals = steps.groupBy("as_of", *month).agg(F.sum("sales").alias("added"), F.sum("revenue").alias("change"))
    in_order = Window.partitionBy(*month).orderBy("as_of")
    last = changes.agg(F.last_day(F.max("changed_at").cast("date"))).scalar()
    known = totals.select(
        "as_of", *month, "added", "change", F.sum("added").over(in_order).alias("sales"), F.sum("change").over(in_order).alias("revenue"),
        F.coalesce(F.add_months(F.trunc(F.lead("as_of").over(in_order), "month"), -1), last).alias("until"),
    ).where("sales > 0 OR added <> 0")
    # What is known stays so until the next step; months without sales are not carried on.
    until = F.when(F.col("sales") > 0, F.last_day("until")).otherwise(F.col("as_of"))
    months = F.sequence(F.trunc("as_of", "month"), until, F.expr("INTERVAL 1 MONTH"))
    return known.select("as_of", *month, "sales", "revenue", "change", F.explode(months).alias("month")).select(
        F.last_day("month").alias("as_of"), *month, "sales", F.col("revenue").try_cast(TOTAL).alias("revenue"),
        F.when(F.last_day("month") == F.col("as_of"), F.col("change")).otherwise(0).try_cast(TOTAL).alias("change"),
    )


def orphan_change_events(changes: DataFrame, lake: DataFrame) -> DataFrame:
    """Events that do not fit the lake: updates or deletes of sales it does not hold
    ('missing_sale') and inserts of sales it already holds ('existing_sale')."""
    events = normalize_ops(changes).dropDuplicates(["change_id"])
    stored = lake.select("sale_id").distinct().withColumn("_stored", F.lit(True))
    joined = events.join(stored, "sale_id", "left")
    stored_flag = F.coalesce("_stored", F.lit(False))
    issue = F.when(F.col("op").isin("U", "D") & ~stored_flag, "missing_sale").when(
        (F.col("op") == "I") & stored_flag, "existing_sale"
    )
    return (
        joined.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("change_id", "sale_id", "op", "changed_at", "issue")
    )


def upsert_rows(last: DataFrame, on: _dt.date | str | None = None) -> DataFrame:
    """Lake-shaped rows of the sales whose last event is an insert or update, with the
    contract's broken rules in ``reasons`` (empty when the row is loadable)."""
    rows = last.where(F.col("op").isin(*UPSERT_OPS)).select(
        "sale_id",
        strict_iso_date("sale_date").alias("sale_date"),
        *schema.SALE_COLUMNS[2:],
        "change_id",
        "changed_at",
        "op",
    )
    stamped = add_date_parts(rows.withColumn("processed_on", processing_date(on)))
    return stamped.withColumn("reasons", schema.broken_rules())
