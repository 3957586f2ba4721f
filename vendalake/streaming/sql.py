"""Final results of the streaming jobs stated in plain SQL (DuckDB dialect).

Once the whole source has arrived, a stream's result does not depend on arrival order
or batching, so it equals a batch query over the same table.
"""

from vendalake.plans.loading import APPLY_SALE_CHANGES_SQL
from vendalake.plans.sqlparts import LOADABLE_SQL, PULL_SURVIVORS_SQL

STREAM_DAILY_SALES_SQL = (
    "SELECT sale_date, count(*) AS sale_count, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue "
    f"FROM ({PULL_SURVIVORS_SQL}) s GROUP BY sale_date ORDER BY sale_date NULLS LAST"
)

STREAM_LAKE_INGEST_SQL = (
    "SELECT sale_id, sale_date, product_id, customer_id, quantity, unit_price, amount, seller_id, region, "
    "current_date AS processed_on, CAST(year(sale_date) AS INTEGER) AS sale_year, "
    "CAST(month(sale_date) AS INTEGER) AS sale_month, CAST(day(sale_date) AS INTEGER) AS sale_day "
    f"FROM ({PULL_SURVIVORS_SQL}) s WHERE {LOADABLE_SQL}"
)

STREAM_CHANGE_UPSERT_SQL = APPLY_SALE_CHANGES_SQL
