"""Table schemas and the lake table's contract.

The extract is read with a declared schema: the sale date stays text (it is parsed by a
strict rule later) and money is ``decimal(10,2)``. The lake adds the processing date and
the integer year, month and day partition keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw extract of the legacy sales table, as the source delivers it.
EXTRACT_DDL = (
    "sale_id BIGINT, sale_date STRING, product_id BIGINT, customer_id BIGINT, quantity INT, "
    "unit_price DECIMAL(10,2), amount DECIMAL(10,2), seller_id BIGINT, region STRING, "
    "extracted_at TIMESTAMP_NTZ"
)
EXTRACT_COLUMNS = [
    "sale_id",
    "sale_date",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "amount",
    "seller_id",
    "region",
    "extracted_at",
]

# Columns of one sale, shared by the extract, silver, the change feed and the lake.
SALE_COLUMNS = [
    "sale_id",
    "sale_date",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
    "amount",
    "seller_id",
    "region",
]

PARTITION_COLUMNS = ["sale_year", "sale_month", "sale_day"]

# The partitioned lake table; partition keys last, as Spark stores them.
LAKE_COLUMNS = SALE_COLUMNS + ["processed_on"] + PARTITION_COLUMNS
LAKE_DDL = (
    "sale_id BIGINT, sale_date DATE, product_id BIGINT, customer_id BIGINT, quantity INT, "
    "unit_price DECIMAL(10,2), amount DECIMAL(10,2), seller_id BIGINT, region STRING, "
    "processed_on DATE, sale_year INT, sale_month INT, sale_day INT"
)

# Change feed of the legacy table: one row per insert, update or delete event.
CHANGES_DDL = (
    "change_id BIGINT, sale_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, sale_date STRING, "
    "product_id BIGINT, customer_id BIGINT, quantity INT, unit_price DECIMAL(10,2), "
    "amount DECIMAL(10,2), seller_id BIGINT, region STRING"
)

CUSTOMER_MASTER_DDL = (
    "customer_id BIGINT, customer_name STRING, email STRING, city STRING, region STRING, "
    "created_at TIMESTAMP_NTZ"
)
PRODUCT_MASTER_DDL = (
    "product_id BIGINT, product_name STRING, category STRING, list_price DECIMAL(10,2), "
    "launched_on DATE"
)
SELLER_MASTER_DDL = (
    "seller_id BIGINT, seller_name STRING, home_region STRING, hired_on DATE, is_active BOOLEAN"
)

# Longest region text the lake accepts, in characters.
REGION_MAX_CHARS = 50

# The clean region names of the source's vocabulary.
CLEAN_REGIONS = ["Sudeste", "Sul", "Nordeste", "Centro", "Norte", "Leste", "Oeste"]


def contract_rules() -> list[tuple[str, Column]]:
    """The lake contract as (rule name, broken-when condition), in reporting order.

    A row is loadable when it breaks none: the lake needs a sale date, product, customer,
    quantity and seller, and a region of at most 50 characters (NULL region is allowed).
    """
    return [
        ("null_sale_date", F.col("sale_date").isNull()),
        ("null_product_id", F.col("product_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_quantity", F.col("quantity").isNull()),
        ("null_seller_id", F.col("seller_id").isNull()),
        ("long_region", F.coalesce(F.char_length("region") > REGION_MAX_CHARS, F.lit(False))),
    ]


def broken_rules() -> Column:
    """Array of the names of the contract rules a row breaks, in rule order; empty when loadable."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in contract_rules()]))


def is_loadable() -> Column:
    """True when the row breaks no contract rule."""
    cond = F.lit(True)
    for _, broken in contract_rules():
        cond = cond & ~broken
    return cond
