"""From the raw extract (bronze) to silver: strict dates, one row per sale id.

Silver keeps one whole row per ``sale_id``. Among rows that share an id the survivor is
the first when ordered by the parsed date and then every other column, ascending with
NULLs last, so it does not depend on input order or partitioning, and running the step on
its own output returns the same rows.

Plan: one shuffle on ``sale_id``. ``row_number() == 1`` over the id window lets Spark insert a
partial top-1 (``WindowGroupLimit``) before the exchange, so exact copies collapse map-side.
A hot sale id only costs its own copies; no group is gathered beyond one key's rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.functions.dates import add_date_parts, strict_iso_date

# Order that picks the surviving row among copies of one sale id.
SURVIVOR_ORDER = [
    "sale_date",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "amount",
    "seller_id",
    "region",
    "extracted_at",
]


def parse_sale_date(df: DataFrame, column: str = "sale_date", keep_raw: str | None = None) -> DataFrame:
    """Replace a text date column by its strict ISO parse; optionally keep the text as ``keep_raw``."""
    if keep_raw:
        df = df.withColumn(keep_raw, F.col(column))
    return df.withColumn(column, strict_iso_date(F.col(column)))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by`` (default: every other column
    in schema order, ascending, NULLs last). Whole-row copies always collapse to one row."""
    keys = list(keys)
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_survivor", rank).where(F.col("_survivor") == 1).drop("_survivor")


def silver_with_raw_date(bronze: DataFrame) -> DataFrame:
    """Silver rows plus ``raw_sale_date``, the surviving row's original date text."""
    parsed = parse_sale_date(bronze.select(*schema.EXTRACT_COLUMNS), keep_raw="raw_sale_date")
    # The raw text only breaks ties between rows whose dates are both unparsable.
    return dedup_by_key(parsed, ["sale_id"], SURVIVOR_ORDER + ["raw_sale_date"])


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Silver: sale dates parsed by the strict ISO rule and exactly one row per ``sale_id``."""
    return silver_with_raw_date(bronze).select(*schema.EXTRACT_COLUMNS)


def dated(silver: DataFrame) -> DataFrame:
    """Silver rows with a sale date, plus its year and month."""
    return silver.where(F.col("sale_date").isNotNull()).withColumns(
        {"sale_year": F.year("sale_date").cast("int"), "sale_month": F.month("sale_date").cast("int")}
    )


def processing_date(on: _dt.date | str | None = None) -> Column:
    """The load's processing date: ``on`` when given, else the current date of the run."""
    if on is None:
        return F.current_date()
    return F.lit(on if isinstance(on, _dt.date) else _dt.date.fromisoformat(on))


def stamp_processing_date(df: DataFrame, on: _dt.date | str | None = None) -> DataFrame:
    """Add ``processed_on``, the load's processing date (one value for the whole run)."""
    return df.withColumn("processed_on", processing_date(on))


def stamp_load_columns(silver: DataFrame, on: _dt.date | str | None = None) -> DataFrame:
    """Add ``processed_on`` and the integer ``sale_year``, ``sale_month``, ``sale_day`` keys.

    ``current_date()`` is folded to one value per query, so every row of a run gets the same day.
    """
    return add_date_parts(stamp_processing_date(silver, on))


def to_lake_rows(silver: DataFrame, on: _dt.date | str | None = None) -> DataFrame:
    """Silver rows shaped as lake rows (lake column order, stamped)."""
    return stamp_load_columns(silver, on).select(*schema.LAKE_COLUMNS)


def contract_violations(silver_raw: DataFrame) -> DataFrame:
    """Silver rows the lake contract refuses, with every rule each one breaks.

    Takes the output of :func:`silver_with_raw_date`.
    """
    return (
        silver_raw.withColumn("reasons", schema.broken_rules())
        .where(F.size("reasons") > 0)
        .select("sale_id", "raw_sale_date", "reasons")
    )


def layer_counts(bronze: DataFrame) -> DataFrame:
    """One row: ``bronze_rows`` (raw rows, repeats included) and ``silver_rows``.

    Silver holds one row per distinct sale id, so its size is the distinct count and the
    dedup itself need not run. An empty extract gives one row of zeros.
    """
    return bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct("sale_id").alias("silver_rows"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in a stated order (a top-n, planned as ``TakeOrderedAndProject``)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
