"""Reports over the 20-row seed and the 10-row sample, against hand-computed figures."""

from decimal import Decimal as D

from tests.rows import SAMPLE, SEED, bronze
from vendalake.operators import cleaning, rankings, reports


def _silver(spark, rows):
    return cleaning.silver_sales(bronze(spark, rows))


def test_seed_layers(spark):
    df = bronze(spark, SEED)
    assert cleaning.layer_counts(df).collect()[0].asDict() == {"bronze_rows": 20, "silver_rows": 20}
    assert cleaning.silver_sales(df).count() == 20


def test_seed_monthly_report_in_order(spark):
    got = [tuple(r) for r in reports.monthly_sales(cleaning.dated(_silver(spark, SEED))).collect()]
    assert got == [
        ("2023-11", D("422.04"), 6, D("70.34")),
        ("2023-10", D("68.71"), 1, D("68.71")),
        ("2023-9", D("266.11"), 8, D("33.26")),
        ("2023-8", D("148.29"), 3, D("49.43")),
        ("2023-7", D("686.80"), 16, D("42.93")),  # 42.925 rounds half up
        ("2023-5", D("1358.29"), 23, D("59.06")),
        ("2023-4", D("1197.16"), 22, D("54.42")),
        ("2023-3", D("100.36"), 3, D("33.45")),
        ("2023-2", D("444.09"), 9, D("49.34")),
        ("2023-1", D("1011.25"), 15, D("67.42")),
    ]


def test_seed_monthly_types(spark):
    types = dict(reports.monthly_sales(cleaning.dated(_silver(spark, SEED))).dtypes)
    assert types == {"year_month": "string", "revenue": "decimal(20,2)", "units": "bigint", "avg_ticket": "decimal(20,2)"}


def test_seed_regions_and_quarters(spark):
    silver = _silver(spark, SEED)
    regions = [(r.region, r.revenue, r.rank) for r in reports.region_sales(silver).collect()]
    assert regions == [
        ("Oeste", D("1618.77"), 1),
        ("Leste", D("1515.51"), 2),
        ("Centro", D("1488.69"), 3),
        ("Norte", D("704.61"), 4),
        ("Sul", D("375.52"), 5),
    ]
    quarters = reports.region_quarter_sales(cleaning.dated(silver))
    records = {(r.region, r.quarter, r.revenue) for r in quarters.where("is_record").collect()}
    assert records == {
        ("Oeste", 2, D("824.29")),
        ("Leste", 1, D("860.58")),
        ("Centro", 3, D("529.92")),
        ("Norte", 2, D("447.21")),
        ("Sul", 2, D("295.36")),
    }
    assert quarters.where("region = 'Leste' AND quarter = 4").count() == 0


def test_seed_rankings(spark):
    silver = _silver(spark, SEED)
    dated = cleaning.dated(silver)

    def first_two(df, key, measure):
        return [(r[key], r[measure]) for r in df.orderBy("position").limit(2).collect()]

    assert first_two(rankings.top_months(dated, 2), "year_month", "revenue") == [
        ("2023-5", D("1358.29")), ("2023-4", D("1197.16"))]
    assert first_two(rankings.top_products(silver, 2, "revenue"), "product_id", "revenue") == [
        (101, D("960.72")), (107, D("860.58"))]
    assert first_two(rankings.top_products(silver, 2, "units"), "product_id", "units") == [(109, 17), (101, 16)]
    # 101, 104, 105 and 106 tie on three sales; ties go to the smaller id.
    assert first_two(rankings.top_products(silver, 2, "sale_count"), "product_id", "sale_count") == [(101, 3), (104, 3)]
    assert first_two(rankings.top_sellers(silver, 2), "seller_id", "revenue") == [(14, D("1062.93")), (17, D("815.00"))]


def test_seed_dashboard(spark):
    rows = {(r.metric, r.label): r.revenue for r in rankings.sales_dashboard(_silver(spark, SEED)).collect()}
    assert rows[("best_month", "2023-5")] == D("1358.29")
    assert rows[("best_product", "101")] == D("960.72")
    assert rows[("best_seller", "14")] == D("1062.93")
    assert rows[("best_region", "Oeste")] == D("1618.77")
    assert rows[("worst_region", "Sul")] == D("375.52")
    assert rows[("record_quarter", "Leste 2023-Q1")] == D("860.58")
    assert len(rows) == 5 + 5


def test_sample_daily_report(spark):
    got = [tuple(r) for r in reports.daily_sales(_silver(spark, SAMPLE)).collect()]
    assert [(r[0].isoformat(), r[1], r[2]) for r in got] == [
        ("2023-01-15", 1, D("100.00")),
        ("2023-01-16", 2, D("150.50")),
        ("2023-01-17", 2, D("110.00")),
        ("2023-01-18", 2, D("125.50")),
        ("2023-01-19", 2, D("170.00")),
        ("2023-01-20", 1, D("151.00")),
    ]
    monthly = [tuple(r) for r in reports.monthly_sales(cleaning.dated(_silver(spark, SAMPLE))).collect()]
    assert monthly == [("2023-1", D("807.00"), 19, D("42.47"))]
