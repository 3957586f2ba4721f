"""Customer jobs: monthly activity (exact and sketched), ticket quantiles, first-time versus
returning buyers, recency-frequency-monetary, top customers, customers shared by months and customers entered twice."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vendalake.operators import cleaning, customers, rankings
from vendalake.plans.sqlparts import WITH_SILVER, ratio_sql
from vendalake.session import job_folder
from vendalake.sources.tables import read_customers, read_extract

TOP_K = 10


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.silver_sales(read_extract(spark, source_dir))


def customer_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: distinct buying customers, sales, revenue and revenue per customer."""
    return customers.customer_monthly_activity(cleaning.dated(_silver(spark, source_dir)))


CUSTOMER_MONTHLY_ACTIVITY_SQL = (
    WITH_SILVER
    + "SELECT sale_year, sale_month, count(DISTINCT customer_id) AS customers, count(*) AS sale_count, "
    "CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, "
    + ratio_sql("sum(amount)", "count(DISTINCT customer_id)") + " AS revenue_per_customer "
    "FROM dated GROUP BY sale_year, sale_month"
)


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month, from mergeable HLL sketches."""
    return customers.approx_monthly_customers(cleaning.dated(_silver(spark, source_dir)))


def monthly_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the sale amount per month."""
    return customers.monthly_ticket_quantiles(cleaning.dated(_silver(spark, source_dir)))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: first-time and returning customers and the revenue of each group."""
    return customers.new_vs_returning_customers(cleaning.dated(_silver(spark, source_dir)))


NEW_VS_RETURNING_CUSTOMERS_SQL = (
    WITH_SILVER
    + ", agg AS (SELECT customer_id, sale_year, sale_month, sum(amount) AS revenue "
    "FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id, sale_year, sale_month),\n"
    "per AS (SELECT *, min(sale_year * 12 + sale_month) OVER (PARTITION BY customer_id) = sale_year * 12 + sale_month AS is_new FROM agg)\n"
    "SELECT sale_year, sale_month, count(*) FILTER (WHERE is_new) AS new_customers, "
    "count(*) FILTER (WHERE NOT is_new) AS returning_customers, "
    "CAST(coalesce(sum(revenue) FILTER (WHERE is_new), 0) AS DECIMAL(20,2)) AS new_revenue, "
    "CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_new), 0) AS DECIMAL(20,2)) AS returning_revenue "
    "FROM per GROUP BY sale_year, sale_month"
)


def customer_rfm(
    spark: SparkSession, source_dir: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Per customer: days since last purchase, purchases and total spent, as of a date
    (by default the day after the latest sale)."""
    return customers.customer_rfm(cleaning.dated(_silver(spark, source_dir)), as_of)


CUSTOMER_RFM_SQL = (
    WITH_SILVER
    + ", ref AS (SELECT max(sale_date) + 1 AS r FROM dated)\n"
    "SELECT customer_id, max(sale_date) AS last_purchase, "
    "CAST(datediff('day', max(sale_date), (SELECT r FROM ref)) AS INTEGER) AS recency_days, "
    "count(*) AS frequency, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS monetary "
    "FROM dated WHERE customer_id IS NOT NULL AND sale_date <= (SELECT r FROM ref) GROUP BY customer_id"
)


def top_customers(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k customers who spent the most, with their names."""
    return rankings.top_customers(_silver(spark, source_dir), read_customers(spark, source_dir), k)


TOP_CUSTOMERS_SQL = (
    WITH_SILVER
    + "SELECT position, t.customer_id, c.customer_name, revenue, sale_count FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS position, * FROM ("
    "SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS sale_count FROM silver "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id) a WHERE revenue IS NOT NULL) t "
    f"LEFT JOIN customer_master c ON t.customer_id = c.customer_id WHERE position <= {TOP_K}"
)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-purchase month and months since: active customers, retention and revenue."""
    return customers.customer_cohort_retention(cleaning.dated(_silver(spark, source_dir)))


CUSTOMER_COHORT_RETENTION_SQL = (
    WITH_SILVER
    + ", sales AS (SELECT *, min(date_trunc('month', sale_date)) OVER (PARTITION BY customer_id) AS cohort FROM dated WHERE customer_id IS NOT NULL),\n"
    "sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort)\n"
    "SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month, "
    "CAST(datediff('month', cohort, sale_date) AS INTEGER) AS months_since, cohort_size, count(DISTINCT customer_id) AS active_customers, "
    "CAST(count(DISTINCT customer_id) AS DOUBLE) / cohort_size AS retention, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue "
    "FROM sales JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size"
)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that the same customer buys on the same day, and how much more often than chance."""
    return customers.products_bought_together(_silver(spark, source_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = (
    WITH_SILVER
    + ", bought AS (SELECT DISTINCT customer_id, sale_date, product_id FROM dated WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),\n"
    "held AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),\n"
    "pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets FROM bought a "
    "JOIN bought b USING (customer_id, sale_date) WHERE a.product_id < b.product_id GROUP BY ALL)\n"
    "SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b, baskets "
    "* (SELECT CAST(count(*) AS DOUBLE) FROM (SELECT DISTINCT customer_id, sale_date FROM bought)) / (CAST(a.n AS DOUBLE) * b.n) AS lift "
    "FROM pairs JOIN held a ON product_a = a.product_id JOIN held b ON product_b = b.product_id"
)


def customer_segments(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Customers grouped into k segments of similar recency, frequency and spending."""
    return customers.customer_segments(customer_rfm(spark, source_dir), k)


def customers_across_months(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Estimated customers who bought in either and in both of any two months, from summaries stored at ``path``."""
    path = path or f"{job_folder(spark, 'customers_across_months')}/summaries"
    customers.monthly_customer_summaries(cleaning.dated(_silver(spark, source_dir))).write.mode("overwrite").parquet(path)
    return customers.customers_across_months(spark.read.parquet(path))


#: The exact numbers that ``customers_across_months`` estimates.
CUSTOMERS_ACROSS_MONTHS_SQL = (
    WITH_SILVER
    + ", bought AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month, customer_id FROM dated WHERE customer_id IS NOT NULL),"
    " months AS (SELECT month, count(*) AS n FROM bought GROUP BY month),"
    " shared AS (SELECT a.month AS month_a, b.month AS month_b, count(*) AS n FROM bought a JOIN bought b USING (customer_id) GROUP BY ALL)\n"
    "SELECT a.month AS month_a, b.month AS month_b, a.n + b.n - coalesce(s.n, 0) AS either_estimate, coalesce(s.n, 0) AS both_estimate "
    "FROM months a JOIN months b ON a.month < b.month LEFT JOIN shared s ON s.month_a = a.month AND s.month_b = b.month"
)


def customers_entered_twice(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Customers registered more than once; the matches behind each group are stored at ``path``, with what matched."""
    path = path or f"{job_folder(spark, 'customers_entered_twice')}/matches"
    customers.customer_matches(read_customers(spark, source_dir)).write.mode("overwrite").parquet(path)
    return customers.match_groups(spark.read.parquet(path))


CUSTOMERS_ENTERED_TWICE_SQL = (
    "WITH RECURSIVE plain AS (SELECT customer_id, "
    + ", ".join(
        f"nullif(trim(regexp_replace(lower(strip_accents({column})), '\\s+', ' ', 'g')), '') AS {name}"
        for column, name in (("email", "email"), ("customer_name", "name"), ("city", "city"))
    )
    + " FROM customer_master), matches AS (SELECT a.customer_id AS a, b.customer_id AS b FROM plain a JOIN plain b ON a.customer_id <> b.customer_id "
    "AND (a.email = b.email OR (a.city = b.city AND (a.name = b.name OR (length(a.name) >= 12 AND length(b.name) >= 12 "
    "AND levenshtein(a.name, b.name) = 1))))), "
    "reached AS (SELECT a, b FROM matches UNION SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a), "
    "groups AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a)\n"
    "SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"
)


def purchase_sequences(spark: SparkSession, source_dir: str, least_share: float = 0.05) -> DataFrame:
    """Products that customers buy one after another on later days, to time follow-up offers."""
    return customers.purchase_sequences(_silver(spark, source_dir), least_share)


#: Joins every purchase with all later ones; products that too few customers buy are left out before.
PURCHASE_SEQUENCES_SQL = (
    WITH_SILVER
    + ", bought AS (SELECT DISTINCT customer_id AS c, product_id AS p, sale_date AS d FROM dated WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),"
    " everyone AS (SELECT count(DISTINCT c) AS n FROM bought),"
    " ones AS (SELECT p, count(DISTINCT c) AS n FROM bought GROUP BY p HAVING count(DISTINCT c) / (SELECT n FROM everyone) >= 0.05),"
    " b AS (SELECT * FROM bought WHERE p IN (SELECT p FROM ones)),"
    " pairs AS (SELECT x.p AS p1, y.p AS p2, count(DISTINCT x.c) AS n FROM b x JOIN b y ON x.c = y.c AND x.d < y.d GROUP BY ALL),"
    " triples AS (SELECT x.p AS p1, y.p AS p2, z.p AS p3, count(DISTINCT x.c) AS n FROM b x JOIN b y ON x.c = y.c AND x.d < y.d "
    "JOIN b z ON y.c = z.c AND y.d < z.d GROUP BY ALL)\n"
    "SELECT p1 AS first_product, p2 AS second_product, NULL::BIGINT AS third_product, pairs.n AS customers, pairs.n / ones.n AS follow_rate "
    "FROM pairs JOIN ones ON p = p1 WHERE pairs.n / (SELECT n FROM everyone) >= 0.05 UNION ALL "
    "SELECT p1, p2, p3, t.n, t.n / pairs.n FROM triples t JOIN pairs USING (p1, p2) WHERE t.n / (SELECT n FROM everyone) >= 0.05"
)
