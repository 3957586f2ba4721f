"""One current row per sale from sources that hold different versions of it.

A version is a row of an extract (known since it was pulled), an event of the change feed (known
since the change) or a row of the lake (known since its processing date). The version known since the
latest time wins. All sources pass through one shuffle on the sale id, with a partial top-1 before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake import schema
from vendalake.operators import changes as feed
from vendalake.operators import cleaning

#: Which source wins among versions known since the same time.
SOURCE_ORDER = ["changes", "extract", "lake"]


def _versions(rows: DataFrame, source: str, known_since: str) -> DataFrame:
    of_feed = source == "changes"
    return rows.select(
        *schema.SALE_COLUMNS,
        F.lit(source).alias("source"),
        F.col(known_since).cast("timestamp_ntz").alias("known_since"),
        (F.col("change_id") if of_feed else F.lit(None).cast("bigint")).alias("change_id"),
        (F.col("op") if of_feed else F.lit(None).cast("string")).alias("op"),
        (F.col("raw_sale_date") if "raw_sale_date" in rows.columns else F.lit(None).cast("string")).alias("raw_sale_date"),
    )


def newest_versions(lake: DataFrame, extracts: Sequence[DataFrame], changes: DataFrame) -> DataFrame:
    """The newest version of every sale in any source, deletes included.

    Of versions known since the same time, an event beats an extract row and an extract row beats a
    lake row; then the greatest ``change_id`` wins, and among other rows the first in silver order.
    A version without a time is the oldest. ``reasons`` lists the contract rules that it breaks.
    """
    parsed = lambda df: cleaning.parse_sale_date(df, keep_raw="raw_sale_date")
    every = [_versions(parsed(feed.normalize_ops(changes)), "changes", "changed_at"), _versions(lake, "lake", "processed_on")]
    every += [_versions(parsed(extract), "extract", "extracted_at") for extract in extracts]
    rank = F.array_position(F.lit(SOURCE_ORDER), F.col("source"))
    order = [F.col("known_since").desc_nulls_last(), rank, F.col("change_id").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in (*schema.SALE_COLUMNS[1:], "raw_sale_date")]
    newest = cleaning.dedup_by_key(reduce(DataFrame.unionByName, every), ["sale_id"], order)
    return newest.withColumn("reasons", schema.broken_rules())
