"""Strict dates, money, the silver survivor and the contract, on rows built here (odd ones included)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.rows import PULLED, bronze
from vendalake.functions import cast_money, line_total, ratio_money, strict_iso_date, year_month_label
from vendalake.operators import audits, cleaning, reports


# Date texts below are deliberately malformed, made up for the test.
@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-03-05", dt.date(2023, 3, 5)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2021-02-30", None),
        ("2023-13-01", None),
        ("2023-00-10", None),
        ("05/03/2021", None),
        ("2021-3-5", None),
        ("2021-03-05 10:00:00", None),
        (" 2021-03-05", None),
        ("2021-03-05 ", None),
        ("2021-03-05\n", None),
        ("", None),
        ("abcd-ef-gh", None),
        (None, None),
    ],
)
def test_strict_iso_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(strict_iso_date("t")).first()[0] == expected


def test_strict_date_ignores_parser_policy(spark):
    df = spark.createDataFrame([("2021-02-30",), ("2021-3-5",), ("2021-03-05",)], "t STRING")
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        for policy in ["LEGACY", "EXCEPTION", "CORRECTED"]:
            spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
            got = [r[0] for r in df.select(strict_iso_date("t")).collect()]
            assert got == [None, None, dt.date(2021, 3, 5)]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)


def test_money_rounding_and_overflow(spark):
    df = spark.createDataFrame(
        [(D("123456789.12"), D("2.01"), 2, 3, D("50.64")), (D("1.00"), D("-2.01"), 2, 0, None)],
        "big DECIMAL(12,2), amount DECIMAL(10,2), units INT, qty INT, price DECIMAL(10,2)",
    )
    rows = df.select(
        cast_money("big").alias("m"),
        ratio_money("amount", "units").alias("r"),
        ratio_money("amount", F.lit(0)).alias("z"),
        line_total("qty", "price").alias("lt"),
    ).collect()
    assert rows[0].m is None  # does not fit decimal(10,2)
    assert rows[0].r == D("1.01")  # 1.005 half up
    assert rows[1].r == D("-1.01")  # half away from zero
    assert rows[0].z is None
    assert rows[0].lt == D("151.92")
    assert rows[1].lt is None


def test_line_total_overflow_is_null(spark):
    df = spark.createDataFrame([(9999, D("99999999.99"))], "qty INT, price DECIMAL(10,2)")
    assert df.select(line_total("qty", "price")).first()[0] is None


def test_year_month_label_is_unpadded(spark):
    df = spark.createDataFrame([(2023, 7), (2023, 10), (None, 1)], "y INT, m INT")
    assert [r[0] for r in df.select(year_month_label("y", "m")).collect()] == ["2023-7", "2023-10", None]


# Sales below are made up for the tests, odd values included on purpose.
def _sale(i, date, amount="10.00", region="Sul", product=101, pulled=PULLED, qty=1):
    return (i, date, product, 1001, qty, "10.00", amount, 1, region, pulled)


def test_silver_survivor_rules(spark):
    rows = [
        _sale(1, "2021-03-05"), _sale(1, "2021-03-05"),  # exact copies
        _sale(2, "2021-03-06"), _sale(2, "2021-03-05"),  # earlier date wins
        _sale(3, None), _sale(3, "2021-03-05"),  # a valid date beats NULL
        _sale(4, "2021-02-30"), _sale(4, "2021-03-07"),  # unparsable counts as NULL
        _sale(5, "2021-03-05"), _sale(6, "2021-03-05"),  # different ids stay
        _sale(7, "2021-03-05", region="SUL"), _sale(7, "2021-03-05", region="Sul"),  # code-point order
    ]
    silver = {r.sale_id: r for r in cleaning.silver_sales(bronze(spark, rows)).collect()}
    assert len(silver) == 7
    assert silver[2].sale_date == dt.date(2021, 3, 5)
    assert silver[3].sale_date == dt.date(2021, 3, 5)
    assert silver[4].sale_date == dt.date(2021, 3, 7)
    assert silver[7].region == "SUL"


def test_silver_is_repeatable_and_idempotent(spark):
    rows = [_sale(i % 7, f"2021-03-{1 + i % 9:02d}", amount=f"{i}.00") for i in range(60)]
    df = bronze(spark, rows)
    one = sorted(map(tuple, cleaning.silver_sales(df).collect()))
    shuffled = sorted(map(tuple, cleaning.silver_sales(df.repartition(5).orderBy(F.rand(3))).collect()))
    assert one == shuffled
    silver = cleaning.silver_sales(df)
    again = cleaning.silver_sales(silver.withColumn("sale_date", F.col("sale_date").cast("string")))
    assert sorted(map(tuple, again.collect())) == one


def test_contract_reasons(spark):
    long_region = "x" * 51
    rows = [
        _sale(1, "2021-02-30"),
        _sale(2, "2021-03-05", region=long_region, product=None),
        _sale(3, "2021-03-05", region="São Paulo"),
        _sale(4, "2021-03-05", region="é" * 50),  # 50 characters, 100 bytes
    ]
    got = {r.sale_id: (r.raw_sale_date, r.reasons) for r in cleaning.contract_violations(
        cleaning.silver_with_raw_date(bronze(spark, rows))).collect()}
    assert got == {1: ("2021-02-30", ["null_sale_date"]), 2: ("2021-03-05", ["null_product_id", "long_region"])}


def test_reports_on_edge_cases(spark):
    rows = [
        _sale(1, "2021-09-01", amount="10.00"), _sale(2, "2021-09-02", amount=None),
        _sale(3, "2021-10-01", amount="60000000.00"), _sale(4, "2021-10-02", amount="60000000.00"),
        _sale(5, "2021-11-01", amount="5.00", qty=1), _sale(6, "2021-11-02", amount="5.00", qty=-1),
    ]
    monthly = [tuple(r) for r in reports.monthly_sales(cleaning.dated(cleaning.silver_sales(bronze(spark, rows)))).collect()]
    assert monthly == [
        ("2021-11", D("10.00"), 0, None),
        ("2021-10", D("120000000.00"), 2, D("60000000.00")),
        ("2021-9", D("10.00"), 2, D("5.00")),
    ]


def test_empty_extract(spark):
    empty = bronze(spark, [])
    assert cleaning.layer_counts(empty).collect()[0].asDict() == {"bronze_rows": 0, "silver_rows": 0}
    report = reports.monthly_sales(cleaning.dated(cleaning.silver_sales(empty)))
    assert report.count() == 0
    assert [t for _, t in report.dtypes] == ["string", "decimal(20,2)", "bigint", "decimal(20,2)"]
    assert reports.daily_sales(cleaning.silver_sales(empty)).count() == 0


def test_duplicate_conflicts_and_nulls(spark):
    later = dt.datetime(2024, 2, 1)
    rows = [
        _sale(1, "2021-03-05"), _sale(1, "2021-03-05"),
        _sale(2, "2021-03-05"), _sale(2, "2021-03-06", pulled=later),
        _sale(3, "2021-03-05", amount=None), _sale(3, "2021-03-05"),
        _sale(4, "2021-03-05"),
    ]
    got = {r.sale_id: (r.copies, r.versions, r.differing_columns)
           for r in audits.duplicate_id_conflicts(bronze(spark, rows)).collect()}
    assert got == {1: (2, 1, []), 2: (2, 2, ["sale_date", "extracted_at"]), 3: (2, 2, ["amount"])}


def test_results_do_not_depend_on_ansi_mode(spark, data_root):
    from vendalake.plans import extract, quality

    folder = f"{data_root}/odd"
    jobs = [extract.silver_sales, extract.monthly_sales, quality.recompute_line_totals, quality.unparsable_sale_dates]
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results[ansi] = [sorted(map(tuple, job(spark, folder).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]
