"""Reports on a few rows made up for the tests, with results worked out by hand."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import bronze
from vendalake.operators import audits, cleaning, customers, rankings


def silver(spark, rows):
    return cleaning.silver_sales(bronze(spark, rows))


def sale(i, day, customer=1, product=10, amount="1.00", price="1.00", seller=5, region="Sul", quantity=1):
    return (i, day, product, customer, quantity, price, amount, seller, region)


def test_recency_counts_from_the_day_after_the_last_sale_of_anyone(spark):
    rows = [sale(1, "2023-05-01", amount="2.50"), sale(2, "2023-05-02", amount=None), sale(3, "2023-05-10", customer=None), sale(4, None, customer=2)]
    got = customers.customer_rfm(cleaning.dated(silver(spark, rows))).collect()
    assert [tuple(r) for r in got] == [(1, dt.date(2023, 5, 2), 9, 2, Decimal("2.50"))]


def test_cohorts(spark):
    rows = [
        sale(1, "2022-12-31", customer=1, amount="5.00"), sale(2, "2022-12-01", customer=2, amount=None),
        sale(3, "2023-02-01", customer=1, amount="7.00"), sale(4, "2023-02-28", customer=1, amount="1.00"),
        sale(5, "2023-02-03", customer=3, amount="2.00"), sale(6, "2023-02-03", customer=None), sale(7, None, customer=4),
    ]
    got = sorted(map(tuple, customers.customer_cohort_retention(cleaning.dated(silver(spark, rows))).collect()))
    assert got == [
        (2022, 12, 0, 2, 2, 1.0, Decimal("5.00")), (2022, 12, 2, 2, 1, 0.5, Decimal("8.00")), (2023, 2, 0, 1, 1, 1.0, Decimal("2.00")),
    ]


def test_list_price_tolerance_is_exact_and_every_product_listed(spark):
    products = spark.createDataFrame([(10, Decimal("0.70")), (11, Decimal("1.00")), (12, Decimal("3.00"))], "product_id long, list_price decimal(10,2)")
    rows = [sale(1, None, price="0.63"), sale(2, None, price="0.77"), sale(3, None, price="0.62"), sale(4, None, product=11, price=None), sale(5, None, product=99)]
    got = {r.product_id: tuple(r)[2:] for r in audits.price_list_deviation(silver(spark, rows), products).collect()}
    assert got == {10: (3, 1, Decimal("0.62"), Decimal("0.77"), 1 / 3), 11: (0, 0, None, None, None), 12: (0, 0, None, None, None)}


def test_white_space_does_not_make_another_region(spark):
    sellers = spark.createDataFrame([(5, "Sul"), (6, None)], "seller_id long, home_region string")
    rows = [sale(i, None, region=r, amount="2.00") for i, r in enumerate(["SUL\t", " sul\n", " Sul", "Norte", None])] + [sale(9, None, seller=6, region="x")]
    assert [tuple(r) for r in audits.seller_region_mismatch(silver(spark, rows), sellers).collect()] == [(5, "Sul", 4, 1, Decimal("2.00"), 0.25)]


def test_dashboard_ties_and_gaps(spark):
    rows = [
        sale(1, "2023-01-05", product=11, seller=None, region="Sul", amount="10.00"), sale(2, "2023-02-05", product=10, region="Norte", amount="10.00"),
        sale(3, None, product=None, seller=7, region=None, amount="99.00"), sale(4, "2023-05-05", product=12, region="Sul", amount="10.00"),
        sale(5, "2023-06-01", product=13, region="Leste", amount=None),
    ]
    got = sorted((r.metric, r.label, str(r.revenue)) for r in rankings.sales_dashboard(silver(spark, rows)).collect())
    assert got == [
        ("best_month", "2023-1", "10.00"), ("best_product", "10", "10.00"), ("best_region", "Sul", "20.00"), ("best_seller", "7", "99.00"),
        ("record_quarter", "Norte 2023-Q1", "10.00"), ("record_quarter", "Sul 2023-Q1", "10.00"), ("worst_region", "Norte", "10.00"),
    ]


def test_top_customers_without_a_master_row(spark):
    master = spark.createDataFrame([(1, "Ana"), (3, "Rui")], "customer_id long, customer_name string")
    rows = [sale(1, None, customer=2, amount="5.00"), sale(2, None, customer=1, amount="5.00"), sale(3, None, customer=3, amount="1.00"), sale(4, None, customer=None, amount="9.00")]
    got = rankings.top_customers(silver(spark, rows), master, 2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, "Ana", Decimal("5.00"), 1), (2, 2, None, Decimal("5.00"), 1)]


def test_customers_entered_twice_and_what_matched(spark):
    """Made-up customers: variants of names, cities and addresses."""
    rows = [
        (1, "João  da Silva", "j@x.example", "São Bento"), (2, "joao da silva ", None, "Sao Bento"), (3, "Joao da Silvo", None, " sao bento"),
        (4, "Joao da Silva", None, "Campo Alto"), (5, "Someone Else", " J@X.example", None), (6, "Ana Lima", "", "Campo Alto"),
        (7, "Ana Lime", "", "Campo Alto"), (8, None, None, None), (9, "Maria Aparecida", None, "Rio"), (10, "Maria Aparecia", None, "Rio"),
        (11, "Mria Aparecia", None, "Rio"), (12, "Maria Aparecidos", None, "Rio"),
    ]
    table = spark.createDataFrame(rows, "customer_id long, customer_name string, email string, city string")
    matches = customers.customer_matches(table)
    assert sorted(map(tuple, matches.collect())) == [
        (2, 1, "name"), (3, 1, "similar name"), (5, 1, "email"), (10, 9, "similar name"), (11, 10, "similar name"),
    ]
    groups = sorted(map(tuple, customers.match_groups(matches).collect()))
    assert groups == [(i, 1, 4) for i in (1, 2, 3, 5)] + [(i, 9, 3) for i in (9, 10, 11)]
    assert customers.match_groups(customers.customer_matches(table.where("customer_id = 8"))).collect() == []


def test_no_task_gets_the_shortened_names_of_all_customers(spark):
    table = spark.createDataFrame([(1, "Maria Aparecida", None, "Rio")], "customer_id long, customer_name string, email string, city string")
    plan = customers.customer_matches(table)._jdf.queryExecution().executedPlan().toString()
    assert any("SortMergeJoin" in line and "rest#" in line for line in plan.splitlines())


def test_customers_of_combined_months(spark):
    rows = [sale(i, day, customer=who) for i, (day, who) in enumerate([
        ("2022-11-03", 1), ("2022-12-30", 1), ("2022-12-31", 2), ("2023-01-01", 2), ("2023-05-05", 3), ("2023-05-06", None),
    ])]
    months = customers.monthly_customer_summaries(cleaning.dated(silver(spark, rows)))
    across = {(r.month_a.month, r.month_b.month): (r.either_estimate, r.both_estimate) for r in customers.customers_across_months(months).collect()}
    assert across == {(11, 12): (2, 1), (11, 1): (2, 0), (11, 5): (2, 0), (12, 1): (2, 1), (12, 5): (3, 0), (1, 5): (2, 0)}
    years = customers.period_summaries(months, F.trunc("month", "year"))
    assert [(r.estimate, r.month.year) for r in years.select("month", F.theta_sketch_estimate("customers").alias("estimate")).orderBy("month").collect()] == [(2, 2022), (2, 2023)]


def test_large_sketches_stay_near_the_exact_numbers(spark):
    bought = spark.range(150_000).selectExpr("id % 90000 AS customer_id", "IF(id < 75000, DATE'2023-01-05', DATE'2023-03-05') AS sale_date")
    found = customers.customers_across_months(customers.monthly_customer_summaries(bought)).first()
    assert abs(found.either_estimate - 90_000) <= 4500 and abs(found.both_estimate - 60_000) <= 4500


@pytest.mark.parametrize("k", [1, 3, 5, 40])
def test_segments_keep_their_promises(spark, k):
    rng = random.Random(k)
    points = [(rng.choice([3, 300]) + rng.randrange(9), rng.choice([1, 50]) + rng.randrange(3), Decimal(rng.choice([5, 9000]) + rng.randrange(40))) for _ in range(30)]
    rows = [(i, *points[i % len(points)]) for i in range(90)]
    table = spark.createDataFrame(rows, "customer_id long, recency_days int, frequency long, monetary decimal(20,2)")
    found = {row.customer_id: row.segment for row in customers.customer_segments(table, k).collect()}
    assert set(found) == set(range(90))
    numbers = sorted(set(found.values()))
    assert numbers == list(range(1, min(k, len(set(points))) + 1))
    assert all(found[i] == found[i % len(points)] for i in found)  # equal points together
    columns = [[float(row[c]) for row in rows] for c in (1, 2, 3)]
    scaled = []
    for column in columns:
        mean = sum(column) / len(column)
        spread = math.sqrt(sum((x - mean) ** 2 for x in column) / len(column))
        scaled.append([(x - mean) / spread if spread else 0.0 for x in column])
    place = dict(enumerate(zip(*scaled)))
    members = {segment: [i for i in found if found[i] == segment] for segment in numbers}
    centres = {segment: [sum(place[i][c] for i in own) / len(own) for c in range(3)] for segment, own in members.items()}
    nearer = sum(min(math.dist(place[i], centre) for centre in centres.values()) < math.dist(place[i], centres[found[i]]) - 1e-9 for i in found)
    assert nearer <= 0.01 * len(found)
    spent = [sum(rows[i][3] for i in members[segment]) / len(members[segment]) for segment in numbers]
    assert spent == sorted(spent, reverse=True)


def test_purchase_sequences_need_later_days(spark):
    bought = [
        (1, 10, "2023-01-01"), (1, 20, "2023-01-01"), (1, 10, "2023-01-05"), (1, 30, "2023-01-09"),
        (2, 20, "2023-02-01"), (2, 10, "2023-02-02"), (2, 30, "2023-02-02"), (3, 10, "2023-03-01"), (4, None, "2023-03-01"),
    ]
    rows = [sale(i, day, customer=who, product=what) for i, (who, what, day) in enumerate(bought)]
    got = sorted(customers.purchase_sequences(silver(spark, rows), 0.6).collect(), key=str)
    assert [tuple(row) for row in got] == [(20, 10, None, 2, 1.0), (20, 30, None, 2, 1.0)]
    every = {tuple(row)[:4] for row in customers.purchase_sequences(silver(spark, rows), 0.1).collect()}
    assert every == {(10, 10, None, 1), (10, 30, None, 1), (20, 10, None, 2), (20, 30, None, 2), (10, 10, 30, 1), (20, 10, 30, 1)}
