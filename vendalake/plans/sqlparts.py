"""Fragments for the plain-SQL statements of the jobs' results (DuckDB dialect).

The silver rule in SQL: strict ISO dates (exactly ``yyyy-MM-dd``, a real day), then the
first row per sale id by the survivor order, NULLs last.
"""

# The day that a text names by the strict rule, else NULL.
STRICT_DATE_VALUE_SQL = (
    "CASE WHEN length(sale_date) = 10 AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND substr(sale_date, 1, 4) <> '0000' THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END"
)

PARSED_EXTRACT_SQL = f"""
SELECT sale_id,
       {STRICT_DATE_VALUE_SQL} AS sale_date,
       product_id, customer_id, quantity, unit_price, amount, seller_id, region,
       extracted_at, sale_date AS raw_sale_date
FROM legacy_sales
"""

_SURVIVOR_KEYS = [
    "sale_date", "product_id", "customer_id", "quantity", "unit_price", "amount",
    "seller_id", "region", "extracted_at", "raw_sale_date",
]


def survivors_sql(first_keys: list[str]) -> str:
    """One row per sale id of the parsed extract: the first by ``first_keys`` and then the
    silver order, every key ascending with NULLs last."""
    order = ", ".join(f"{k} ASC NULLS LAST" for k in first_keys + _SURVIVOR_KEYS)
    return (
        "SELECT sale_id, sale_date, product_id, customer_id, quantity, unit_price, amount, seller_id, "
        "region, extracted_at, raw_sale_date FROM (SELECT *, row_number() OVER (PARTITION BY sale_id "
        f"ORDER BY {order}) AS rn FROM ({PARSED_EXTRACT_SQL}) parsed) ranked WHERE rn = 1"
    )


SILVER_SQL = survivors_sql([])

# Surviving pull of each sale id in the streamed extract: the earliest extraction first.
PULL_SURVIVORS_SQL = survivors_sql(["extracted_at"])

# Silver and silver rows with a date (plus year and month) as named subqueries.
WITH_SILVER = (
    "WITH silver AS (" + SILVER_SQL + "),\n"
    "dated AS (SELECT *, CAST(year(sale_date) AS INTEGER) AS sale_year, "
    "CAST(month(sale_date) AS INTEGER) AS sale_month FROM silver WHERE sale_date IS NOT NULL)\n"
)

LOADABLE_SQL = (
    "sale_date IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL "
    "AND quantity IS NOT NULL AND seller_id IS NOT NULL "
    "AND (region IS NULL OR length(region) <= 50)"
)


def ratio_sql(numerator: str, denominator: str) -> str:
    """``numerator / denominator`` rounded half up (away from zero) to cents, exactly, as
    DECIMAL(20,2); NULL when the denominator is 0 or a side is NULL."""
    cents = f"CAST(({numerator}) * 100 AS HUGEINT)"
    den = f"CAST(({denominator}) AS HUGEINT)"
    rounded = f"(sign({cents}) * sign({den}) * ((2 * abs({cents}) + abs({den})) // (2 * abs({den}))))"
    return (
        f"CASE WHEN ({denominator}) IS NULL OR ({denominator}) = 0 OR ({numerator}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({rounded} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END"
    )


def label_sql(year: str, month: str) -> str:
    """Unpadded period label ``2023-7``."""
    return f"CAST({year} AS VARCHAR) || '-' || CAST({month} AS VARCHAR)"
