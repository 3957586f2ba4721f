"""Customer analytics: monthly activity (exact and sketched), first-time versus returning
buyers, recency-frequency-monetary scores, stored summaries of who bought, and customers entered twice.

Customer-level work is grouped by customer and then by month; no window spans more than
one customer's months.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vendalake.functions.money import ratio_money, sum_money, zero_money
from vendalake.operators.graph import connected_components
from vendalake.session import shared_folder


def customer_monthly_activity(dated_silver: DataFrame) -> DataFrame:
    """Per month: distinct buying customers, sales, revenue and revenue per customer."""
    return dated_silver.groupBy("sale_year", "sale_month").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("sale_count"),
        sum_money("amount").alias("revenue"),
    ).withColumn("revenue_per_customer", ratio_money("revenue", "customers"))


def approx_monthly_customers(dated_silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per month from mergeable HLL sketches.

    ``lg_config_k=14`` gives a relative standard error near 0.8%. For small months the
    sketch still holds the individual hashes, so the estimate is exact there. The
    sketches are mergeable, so monthly sketches could be stored and rolled up later.
    """
    return dated_silver.groupBy("sale_year", "sale_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("bigint").alias(
            "customers_estimate"
        )
    )


def monthly_ticket_quantiles(dated_silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the sale amount per month.

    ``percentile_approx`` keeps a bounded quantile sketch per month and returns amounts that
    occur in the data; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        dated_silver.where(F.col("amount").isNotNull())
        .groupBy("sale_year", "sale_month")
        .agg(q.alias("_q"))
        .select(
            "sale_year",
            "sale_month",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def new_vs_returning_customers(dated_silver: DataFrame) -> DataFrame:
    """Per month: first-time and returning buying customers and the revenue of each group."""
    per_month = (
        dated_silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "sale_year", "sale_month")
        .agg(sum_money("amount").alias("revenue"))
    )
    month_idx = F.col("sale_year") * 12 + F.col("sale_month")
    first = F.min(month_idx).over(Window.partitionBy("customer_id"))
    flagged = per_month.withColumn("is_new", month_idx == first)
    return flagged.groupBy("sale_year", "sale_month").agg(
        F.count(F.when(F.col("is_new"), True)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), True)).alias("returning_customers"),
        F.coalesce(sum_money(F.when(F.col("is_new"), F.col("revenue"))), zero_money()).alias("new_revenue"),
        F.coalesce(sum_money(F.when(~F.col("is_new"), F.col("revenue"))), zero_money()).alias(
            "returning_revenue"
        ),
    )


def customer_rfm(dated_silver: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Recency (days since last purchase), frequency and monetary value per customer.

    ``as_of`` defaults to the day after the latest sale date, of sales without a customer
    too, computed as a scalar subquery. Sales after ``as_of`` are left out.
    """
    rows = dated_silver.where(F.col("customer_id").isNotNull())
    if as_of is None:
        ref = dated_silver.agg(F.date_add(F.max("sale_date"), 1)).scalar()
    else:
        ref = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))
    return (
        rows.where(F.col("sale_date") <= ref)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(sum_money("amount"), zero_money()).alias("monetary"),
        )
        .select(
            "customer_id",
            "last_purchase",
            F.datediff(ref, F.col("last_purchase")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_cohort_retention(dated_silver: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy in each later month, and for how much.

    ``months_since`` counts calendar months from the cohort's month; ``retention`` is the share
    of the cohort that bought in that month. Sales are reduced to one row per customer and month first.
    """
    month = F.col("sale_year") * 12 + F.col("sale_month") - 1
    months = (
        dated_silver.where("customer_id IS NOT NULL").groupBy("customer_id", month.alias("month"))
        .agg(sum_money("amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    active = months.groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(sum_money("revenue"), zero_money()).alias("revenue")
    )
    # Every member of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"), (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products in one basket: what a customer bought on one day.

    ``baskets`` counts the baskets with both, ``lift`` how much more often that is than chance.
    """
    shared_folder(silver.sparkSession)
    basket = ["customer_id", "sale_date"]
    bought = silver.select(*basket, "product_id").dropna().distinct().checkpoint()
    product = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    a, b = (product.select(F.col("product_id").alias(f"product_{x}"), F.col("held").alias(f"baskets_{x}")) for x in "ab")
    pairs = (
        bought.withColumnRenamed("product_id", "product_a").join(bought.withColumnRenamed("product_id", "product_b"), basket)
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    )
    total = bought.select(*basket).distinct().agg(F.count(F.lit(1))).scalar().cast("double")
    lift = F.col("baskets") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def purchase_sequences(silver: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Sequences of two or three products that customers buy on different days, one after another.

    A sequence is listed if at least ``least_share`` of all customers follow it. ``follow_rate`` is the share
    of those who followed it up to its last product. Each part of such a sequence is followed by as
    many customers at least, so rare products and pairs are left out before the next step; what is
    left for one customer is bounded by the number of common products. For the third product it is
    enough to know the first day on which the second one followed the first.
    """
    shared_folder(silver.sparkSession)
    held = silver.select("customer_id", "product_id", "sale_date").dropna().groupBy("customer_id", "product_id").agg(
        F.collect_set("sale_date").alias("days")
    ).checkpoint()
    everyone = held.agg(F.count_distinct("customer_id")).scalar()

    def common(rows: DataFrame, products: list[str]) -> DataFrame:
        return rows.groupBy(*products).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") / everyone >= least_share).checkpoint()

    bought = lambda name: held.select("customer_id", F.col("product_id").alias(name), F.col("days").alias(f"{name}_days"))
    ones = common(bought("first_product"), ["first_product"])
    first = bought("first_product").join(ones.select("first_product"), "first_product", "left_semi")
    later = lambda name: bought(name).join(ones.select(F.col("first_product").alias(name)), name, "left_semi")
    after = lambda days, day: F.array_min(F.filter(days, lambda x: x > day))
    followed = first.join(later("second_product"), "customer_id").select(
        "customer_id", "first_product", "second_product", after("second_product_days", F.array_min("first_product_days")).alias("day")
    ).where("day IS NOT NULL")
    two = ["first_product", "second_product"]
    pairs = common(followed, two)
    longer = followed.join(pairs.select(*two), two, "left_semi").join(later("third_product"), "customer_id").where(F.array_max("third_product_days") > F.col("day"))
    triples = common(longer, [*two, "third_product"])
    rate = F.col("customers") / F.col("before")
    return (
        pairs.join(ones.withColumnRenamed("customers", "before"), "first_product").withColumn("third_product", F.lit(None).cast("long"))
        .unionByName(triples.join(pairs.withColumnRenamed("customers", "before"), two))
        .select(*two, "third_product", "customers", rate.alias("follow_rate"))
    )


def monthly_customer_summaries(dated_silver: DataFrame, lg_entries: int = 14) -> DataFrame:
    """(month, customers): for each calendar month a Theta sketch of who bought, of bounded size.

    The sketch is exact up to ``2 ** lg_entries`` customers, and off by less than 1% in most cases above.
    """
    month = F.trunc("sale_date", "month").alias("month")
    return dated_silver.where("customer_id IS NOT NULL").groupBy(month).agg(F.theta_sketch_agg("customer_id", lg_entries).alias("customers"))


def period_summaries(summaries: DataFrame, period: Column, lg_entries: int = 14) -> DataFrame:
    """Monthly summaries combined into longer periods, such as ``F.trunc("month", "year")``; named ``month`` too."""
    return summaries.groupBy(period.alias("month")).agg(F.theta_union_agg("customers", lg_entries).alias("customers"))


def customers_across_months(summaries: DataFrame, lg_entries: int = 14) -> DataFrame:
    """For every two months, estimates of the customers who bought in either and in both.

    Works on the rows of ``monthly_customer_summaries`` alone. Each month asks for all later ones by date.
    """
    last = summaries.agg(F.max("month")).scalar()
    later = F.sequence(F.add_months("month", 1), last, F.expr("INTERVAL 1 MONTH"))
    asked = summaries.where(F.col("month") < last).select(F.col("month").alias("month_a"), F.col("customers").alias("a"), F.explode(later).alias("month_b"))
    both = asked.join(summaries.select(F.col("month").alias("month_b"), F.col("customers").alias("b")), "month_b")
    return both.select(
        "month_a", "month_b", F.theta_sketch_estimate(F.theta_union("a", "b", lg_entries)).alias("either_estimate"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both_estimate"),
    )


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Lower case, without accents, and with single spaces between words only; NULL if nothing is left."""
    def plain(text: str | None) -> str | None:
        letters = unicodedata.normalize("NFD", text or "")
        return " ".join("".join(x for x in letters if unicodedata.category(x)[0] != "M").lower().split()) or None

    return pd.Series([plain(text) for text in texts], dtype=object)


def customer_matches(customers: DataFrame, long_name: int = 12) -> DataFrame:
    """(customer_id, same_as, matched_on): links between customers that look like one person.

    Customers match by ``email``, or within a city by ``name``, or there by a ``similar name``: one
    character more, less or other, for names of at least ``long_name`` characters. Of customers with the same
    e-mail, or the same name and city, each is linked to the first; the names themselves are compared
    once. Two similar names are alike once a character is taken out of one or both, so they
    meet under what is left, and few others do.
    """
    shared_folder(customers.sparkSession)
    rows = customers.select("customer_id", *(plain_text(c).alias(n) for c, n in (("email", "email"), ("customer_name", "name"), ("city", "city")))).checkpoint()

    def same(keys: list[str], matched_on: str) -> DataFrame:
        known = rows.dropna(subset=keys)
        first = known.groupBy(*keys).agg(F.min("customer_id").alias("same_as"))
        return known.join(first, keys).where("customer_id > same_as").select("customer_id", "same_as", F.lit(matched_on).alias("matched_on"))

    size = F.length("name")
    names = rows.dropna(subset=["name", "city"]).groupBy("city", "name").agg(F.min("customer_id").alias("customer_id")).where(size >= long_name)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.left("name", i - 1), F.substr("name", i + 1)))
    keyed = names.withColumn("rest", F.explode(F.array_distinct(F.array_append(shorter, F.col("name"))))).checkpoint()
    other = keyed.select("city", "rest", F.col("name").alias("other_name"), F.col("customer_id").alias("same_as"))
    # Spark takes these rows for as few as the names, and would give every task all of them.
    similar = (
        keyed.join(other.hint("merge"), ["city", "rest"]).where((F.col("name") != F.col("other_name")) & (F.col("customer_id") > F.col("same_as")))
        .where(F.levenshtein("name", "other_name") == 1).select("customer_id", "same_as", F.lit("similar name").alias("matched_on")).distinct()
    )
    return same(["email"], "email").unionByName(same(["name", "city"], "name")).unionByName(similar)


def match_groups(matches: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size): customers linked directly or through others; the smallest id names the group."""
    found = connected_components(matches.select(F.col("customer_id").alias("a"), F.col("same_as").alias("b")))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


def customer_segments(rfm: DataFrame, k: int = 5) -> DataFrame:
    """Customers in at most ``k`` segments of similar recency, frequency and spending, by k-means.

    Takes the rows of ``customer_rfm``. Each value counts by its distance from the mean in standard
    deviations. Segment 1 has the highest mean spending. Fewer different customers than ``k``
    give as many segments.
    """
    shared_folder(rfm.sparkSession)
    values = ["recency_days", "frequency", "monetary"]
    rows = rfm.select("customer_id", *values).checkpoint()
    if rows.isEmpty():
        return rows.withColumn("segment", F.lit(1))
    points = rows.select("customer_id", *(F.col(value).cast("double").alias(value) for value in values))
    steps = Pipeline(stages=[
        VectorAssembler(inputCols=values, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=max(k, 2), seed=7, maxIter=200, tol=0.0, predictionCol="cluster"),
    ])
    if k < 2:
        return rows.withColumn("segment", F.lit(1))
    found = steps.fit(points).transform(points).select("customer_id", "cluster").checkpoint()
    placed = rows.join(found, "customer_id")
    # One row for each segment.
    order = Window.orderBy(F.col("spent").desc(), "cluster")
    names = placed.groupBy("cluster").agg(F.avg("monetary").alias("spent")).select("cluster", F.row_number().over(order).alias("segment"))
    return placed.join(F.broadcast(names), "cluster").select("customer_id", *values, "segment")
