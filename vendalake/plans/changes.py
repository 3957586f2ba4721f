"""Change-feed jobs: the latest state of each changed sale and the events that do not fit
the lake. The merge into the lake is ``vendalake.plans.loading.apply_sale_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake.operators import changes
from vendalake.sources.tables import read_changes, read_lake_rows


def latest_sale_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each sale whose last event is an insert or update."""
    return changes.latest_sale_state(read_changes(spark, source_dir))


LATEST_SALE_STATE_SQL = (
    "SELECT sale_id, CASE WHEN length(sale_date) = 10 AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND substr(sale_date, 1, 4) <> '0000' THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date, "
    "product_id, customer_id, quantity, unit_price, amount, seller_id, region, changed_at AS last_changed_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) AS rn "
    "FROM legacy_sale_changes) t WHERE rn = 1 AND upper(op) IN ('I', 'U')"
)


def sale_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each sale in the change feed, with the time span in which it was valid."""
    return changes.sale_version_history(read_changes(spark, source_dir))


SALE_VERSION_HISTORY_SQL = (
    "SELECT change_id, sale_id, CAST(version AS INTEGER) AS version, "
    "CASE WHEN length(sale_date) = 10 AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND substr(sale_date, 1, 4) <> '0000' THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date, "
    "product_id, customer_id, quantity, unit_price, amount, seller_id, region, changed_at AS valid_from, valid_to FROM ("
    "SELECT *, lead(changed_at) OVER w AS valid_to, sum(CASE WHEN upper(op) = 'D' THEN 0 ELSE 1 END) OVER w AS version "
    "FROM (SELECT DISTINCT * FROM legacy_sale_changes) e WINDOW w AS (PARTITION BY sale_id ORDER BY changed_at, change_id)"
    ") t WHERE upper(op) <> 'D'"
)


def revenue_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale month's revenue as known at the end of every month since, to explain why reports changed."""
    return changes.revenue_as_known(read_changes(spark, source_dir))


#: Replays the feed up to the end of each month.
REVENUE_AS_KNOWN_SQL = (
    "WITH ends AS (SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) "
    "AS m FROM legacy_sale_changes), "
    "replayed AS (SELECT m, e.*, CASE WHEN length(sale_date) = 10 AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND substr(sale_date, 1, 4) <> '0000' THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS day, "
    "row_number() OVER (PARTITION BY m, sale_id ORDER BY changed_at DESC, change_id DESC) AS rn "
    "FROM ends JOIN legacy_sale_changes e ON changed_at < m + INTERVAL 1 MONTH), "
    "known AS (SELECT m, year(day) AS y, month(day) AS mo, count(*) AS sales, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue "
    "FROM replayed WHERE rn = 1 AND upper(op) <> 'D' AND day IS NOT NULL GROUP BY ALL)\n"
    "SELECT CAST(last_day(coalesce(a.m, b.m + INTERVAL 1 MONTH)) AS DATE) AS as_of, CAST(coalesce(a.y, b.y) AS INTEGER) AS sale_year, "
    "CAST(coalesce(a.mo, b.mo) AS INTEGER) AS sale_month, coalesce(a.sales, 0) AS sales, CAST(coalesce(a.revenue, 0) AS DECIMAL(20,2)) AS revenue, "
    "CAST(coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(20,2)) AS change "
    "FROM known a FULL JOIN known b ON a.y = b.y AND a.mo = b.mo AND a.m = b.m + INTERVAL 1 MONTH "
    "WHERE coalesce(a.m, b.m + INTERVAL 1 MONTH) <= (SELECT max(m) FROM ends)"
)


def orphan_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates or deletes of sales the lake lacks, and inserts of sales it already holds."""
    return changes.orphan_change_events(read_changes(spark, source_dir), read_lake_rows(spark, source_dir))


ORPHAN_CHANGE_EVENTS_SQL = (
    "SELECT change_id, sale_id, op, changed_at, CASE WHEN op = 'I' THEN 'existing_sale' ELSE 'missing_sale' END AS issue FROM ("
    "SELECT DISTINCT change_id, sale_id, upper(op) AS op, changed_at FROM legacy_sale_changes) e "
    "WHERE (op IN ('U', 'D') AND sale_id NOT IN (SELECT sale_id FROM lake_sales)) "
    "OR (op = 'I' AND sale_id IN (SELECT sale_id FROM lake_sales))"
)
