"""Approximate results stay within their stated bounds; the forecast is well formed."""

import datetime as dt
import math

from pyspark.sql import functions as F

from vendalake.operators import cleaning, customers


def _dated(spark, folder):
    return cleaning.dated(cleaning.silver_sales(spark.read.schema(
        "sale_id BIGINT, sale_date STRING, product_id BIGINT, customer_id BIGINT, quantity INT, "
        "unit_price DECIMAL(10,2), amount DECIMAL(10,2), seller_id BIGINT, region STRING, extracted_at TIMESTAMP_NTZ"
    ).parquet(f"{folder}/legacy_sales.parquet")))


def test_approx_customers_within_bounds(spark, data_root):
    for sample in ("sf0.01", "odd"):
        dated = _dated(spark, f"{data_root}/{sample}")
        exact = {(r.sale_year, r.sale_month): r.customers for r in customers.customer_monthly_activity(dated).collect()}
        approx = {(r.sale_year, r.sale_month): r.customers_estimate for r in customers.approx_monthly_customers(dated).collect()}
        assert set(exact) == set(approx)
        for month, n in exact.items():
            if n < 100:
                assert approx[month] == n
            else:
                assert abs(approx[month] - n) <= 0.05 * n


def test_approx_customers_on_many_distinct(spark):
    # 5000 distinct customers in one month and 50 in another.
    df = spark.range(0, 5050).select(
        F.when(F.col("id") < 5000, F.lit(dt.date(2023, 1, 1))).otherwise(F.lit(dt.date(2023, 2, 1))).alias("sale_date"),
        F.col("id").alias("customer_id"),
    ).withColumns({"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")})
    got = {r.sale_month: r.customers_estimate for r in customers.approx_monthly_customers(df).collect()}
    assert got[2] == 50
    assert abs(got[1] - 5000) <= 250


def test_quantiles_rank_within_one_percent(spark, data_root):
    dated = _dated(spark, f"{data_root}/sf0.01").where(F.col("amount").isNotNull())
    amounts = {}
    for r in dated.select("sale_year", "sale_month", "amount").collect():
        amounts.setdefault((r.sale_year, r.sale_month), []).append(r.amount)
    quantiles = customers.monthly_ticket_quantiles(dated).collect()
    assert len(quantiles) == len(amounts)
    for r in quantiles:
        values = sorted(amounts[(r.sale_year, r.sale_month)])
        n = len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the quantile is an amount of the month"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
