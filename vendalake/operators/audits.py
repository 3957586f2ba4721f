"""Data-quality audits of the extract, silver and the lake.

They watch what the migration has to cope with: unparsable dates, conflicting copies of a
sale, dirty regions, NULLs, odd quantities, stored totals that disagree with the line,
late pulls, ids missing from the masters, and sales doubled or lost in the lake.
Every audit is an aggregate or a filter over one pass, followed by small joins of
aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.functions.dates import strict_iso_date
from vendalake.functions.money import line_total, sum_money


def unparsable_sale_dates(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL raw date texts the strict ISO rule rejects, most frequent first."""
    return (
        bronze.where(F.col("sale_date").isNotNull() & strict_iso_date("sale_date").isNull())
        .groupBy(F.col("sale_date").alias("raw_sale_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sale_id").alias("sale_ids"))
        .orderBy(F.col("rows").desc(), F.col("raw_sale_date"))
    )


def recompute_line_totals(silver: DataFrame) -> DataFrame:
    """Each silver sale with ``line_total`` = quantity x unit price as money."""
    return silver.select(
        "sale_id", "quantity", "unit_price", "amount", line_total().alias("line_total")
    )


def amount_mismatch_audit(silver: DataFrame) -> DataFrame:
    """Silver sales whose stored amount differs from quantity x unit price."""
    lines = silver.withColumn("line_total", line_total())
    return (
        lines.where(
            F.col("amount").isNotNull()
            & F.col("line_total").isNotNull()
            & (F.col("amount") != F.col("line_total"))
        )
        .select(
            "sale_id",
            "sale_date",
            "quantity",
            "unit_price",
            "amount",
            "line_total",
            (F.col("amount") - F.col("line_total")).cast("decimal(11,2)").alias("difference"),
        )
        .orderBy("sale_id")
    )


def duplicate_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Sale ids the extract repeats: copies, distinct versions and the columns that disagree.

    A column disagrees when its non-NULL values are not all equal (min differs from max) or
    when it mixes NULL and non-NULL values. All of it is partial-aggregatable per sale id.
    """
    cols = schema.EXTRACT_COLUMNS
    others = [c for c in cols if c != "sale_id"]
    aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*cols)).alias("versions"),
    ]
    for c in others:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_n_{c}"),
        ]
    grouped = bronze.groupBy("sale_id").agg(*aggs).where(F.col("copies") > 1)
    differs = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))),
            F.lit(c),
        )
        for c in others
    ]
    return grouped.select(
        "sale_id", "copies", "versions", F.array_compact(F.array(*differs)).alias("differing_columns")
    )


def region_value_audit(bronze: DataFrame) -> DataFrame:
    """Each distinct raw region text: rows, whether it is a clean name, its length in characters."""
    length = F.char_length("region").cast("int")
    return bronze.groupBy("region").agg(F.count(F.lit(1)).alias("rows")).select(
        "region",
        "rows",
        F.coalesce(F.col("region").isin(*schema.CLEAN_REGIONS), F.lit(False)).alias("is_clean"),
        length.alias("length"),
        (length > schema.REGION_MAX_CHARS).alias("too_long"),
    )


def late_arriving_sales(dated_silver: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per sale month: silver sales pulled more than ``threshold_days`` after the sale."""
    delay = F.datediff(F.to_date("extracted_at"), F.col("sale_date"))
    return (
        dated_silver.withColumn("_delay", delay)
        .where(F.col("_delay") > threshold_days)
        .groupBy("sale_year", "sale_month")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            sum_money("amount").alias("late_revenue"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def orphan_references(
    silver: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """(dimension, id) pairs that silver names but the dimension's master lacks.

    The three id columns are unpivoted and aggregated in one pass; the aggregated ids are
    then anti-joined once against the union of the three masters' keys.
    """
    refs = silver.select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("dimension"), F.col("product_id").alias("id")),
                F.struct(F.lit("seller").alias("dimension"), F.col("seller_id").alias("id")),
                F.struct(F.lit("customer").alias("dimension"), F.col("customer_id").alias("id")),
            )
        ).alias("ref"),
        "amount",
    ).select("ref.dimension", "ref.id", "amount")
    used = (
        refs.where(F.col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(F.count(F.lit(1)).alias("rows"), sum_money("amount").alias("revenue"))
    )
    known = (
        products.select(F.lit("product").alias("dimension"), F.col("product_id").alias("id"))
        .unionByName(sellers.select(F.lit("seller").alias("dimension"), F.col("seller_id").alias("id")))
        .unionByName(
            customers.select(F.lit("customer").alias("dimension"), F.col("customer_id").alias("id"))
        )
    )
    return used.join(known, ["dimension", "id"], "left_anti")


def column_null_profile(bronze: DataFrame) -> DataFrame:
    """NULL count and share per column of the extract (empty text is not NULL), in one scan."""
    cols = bronze.columns
    counts = bronze.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("filled"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("c"),
    )
    nulls = F.col("_rows") - F.col("c.filled")
    return stacked.select(
        F.col("c.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        nulls.alias("nulls"),
        F.when(F.col("_rows") > 0, nulls.cast("double") / F.col("_rows").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("null_share"),
    )


def quantity_outliers(silver: DataFrame, upper_limit: int = 1000) -> DataFrame:
    """Silver sales whose quantity is zero, negative or above ``upper_limit``."""
    q = F.col("quantity")
    kind = F.when(q == 0, "zero").when(q < 0, "negative").when(q > upper_limit, "large")
    return (
        silver.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("sale_id", "sale_date", "product_id", "quantity", "amount", "kind")
    )


def extract_arrivals(bronze: DataFrame) -> DataFrame:
    """Per extraction day: rows pulled, sale ids pulled for the first time, and repeat rows.

    A sale's first pull is its earliest ``extracted_at`` (equal earliest times count as one
    pull), so repeat rows are the day's rows minus its new ids.
    """
    day = F.to_date("extracted_at")
    pulled = bronze.groupBy(day.alias("extract_day")).agg(F.count(F.lit(1)).alias("rows"))
    first = (
        bronze.groupBy("sale_id")
        .agg(F.min("extracted_at").alias("_first"))
        .groupBy(F.to_date("_first").alias("extract_day"))
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    joined = pulled.join(first, "extract_day", "left")
    new_ids = F.coalesce("new_ids", F.lit(0).cast("bigint"))
    return joined.select("extract_day", "rows", new_ids.alias("new_ids"), (F.col("rows") - new_ids).alias("repeat_rows"))


def lake_repeat_audit(lake: DataFrame) -> DataFrame:
    """Sales stored more than once in the lake, with the revenue the extra copies add."""
    cols = lake.columns
    return (
        lake.groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*cols)).alias("versions"),
            F.sum("amount").alias("_sum"),
            F.max("amount").alias("_max"),
        )
        .where(F.col("copies") > 1)
        .select(
            "sale_id",
            "copies",
            "versions",
            (F.col("_sum") - F.col("_max")).try_cast("decimal(20,2)").alias("extra_revenue"),
        )
    )


def lake_source_reconciliation(dated_silver: DataFrame, lake: DataFrame) -> DataFrame:
    """Per sale date on either side: silver and lake rows and revenue, and whether they match."""
    source = dated_silver.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("source_rows"), sum_money("amount").alias("source_revenue")
    )
    stored = lake.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lake_rows"), sum_money("amount").alias("lake_revenue")
    )
    joined = source.join(stored, "sale_date", "full_outer")
    zero = F.lit(0).cast("bigint")
    src_rows = F.coalesce("source_rows", zero)
    lake_rows = F.coalesce("lake_rows", zero)
    matches = (src_rows == lake_rows) & F.col("source_revenue").eqNullSafe(F.col("lake_revenue"))
    return joined.select(
        "sale_date",
        src_rows.alias("source_rows"),
        lake_rows.alias("lake_rows"),
        "source_revenue",
        "lake_revenue",
        matches.alias("matches"),
    ).orderBy("sale_date")


def price_list_deviation(silver: DataFrame, products: DataFrame, tolerance: str = "0.10") -> DataFrame:
    """Per product of the master: sales priced away from the list price.

    A sale deviates when its unit price differs from the product's list price by more than
    ``tolerance`` of the list price, in exact decimals. Sales are reduced to one row per product
    and price before the join, so a product with very many sales joins as a few rows.
    Output: product_id, list_price, priced_sales (sales with a unit price), deviating_sales,
    min_unit_price, max_unit_price and deviating_share (a double). A product without priced sales
    has counts of 0 and NULL in the last three.
    """
    prices = (
        silver.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    )
    joined = products.select("product_id", "list_price").join(prices, "product_id", "left")
    off = F.abs(F.col("unit_price") - F.col("list_price")) > F.col("list_price") * F.lit(tolerance).cast("decimal(6,4)")
    return joined.groupBy("product_id", "list_price").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("priced_sales"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).cast("bigint").alias("deviating_sales"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    ).withColumn("deviating_share", F.try_divide(F.col("deviating_sales").cast("double"), F.col("priced_sales").cast("double")))


def seller_region_mismatch(silver: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with a home region: sales booked in another region (text compared
    without regard to case and to white space at its ends, so ``SUL\\t`` counts as ``Sul``), and their revenue.

    Output: seller_id, home_region, sales (with a region), outside_sales, outside_revenue
    (NULL when no amount), outside_share (double).
    """
    plain = lambda region: F.lower(F.regexp_replace(region, r"(?U)^\s+|\s+$", ""))
    master = sellers.where(F.col("home_region").isNotNull()).select("seller_id", "home_region")
    per_region = (
        silver.where(F.col("seller_id").isNotNull() & F.col("region").isNotNull())
        .groupBy("seller_id", plain("region").alias("region_key"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    )
    joined = per_region.join(master, "seller_id")
    outside = F.col("region_key") != plain("home_region")
    return joined.groupBy("seller_id", "home_region").agg(
        F.sum("n").cast("bigint").alias("sales"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint").alias("outside_sales"),
        sum_money(F.when(outside, F.col("revenue"))).alias("outside_revenue"),
    ).withColumn("outside_share", F.col("outside_sales").cast("double") / F.col("sales").cast("double"))
