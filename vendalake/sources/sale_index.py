"""Where each sale lay in a lake table when an index of it was built: (sale id, day) pairs.

A stream of changes needs the days that hold the changed sales, and scanning the lake for them
would read every partition on every batch. The index is written once and never changed: the days
that a sale moves to later are in the stream's own state. It is a Parquet folder partitioned by
``bucket``, a hash of the sale id, and its number of buckets grows with the lake. A lookup reads only
the buckets of the ids that it is asked for.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake import schema

INDEX_DDL = "sale_id BIGINT, sale_year INT, sale_month INT, sale_day INT, buckets INT, bucket INT"
ROWS_PER_BUCKET = 10_000_000


def bucket_of(sale_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(sale_id), F.lit(buckets)).cast("int")


def build_index(lake_rows: DataFrame, path: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Write the index of every (sale id, day) pair of the lake rows, replacing any old one."""
    buckets = lake_rows.count() // rows_per_bucket + 1
    entries = lake_rows.select("sale_id", *schema.PARTITION_COLUMNS).withColumns(
        {"buckets": F.lit(buckets), "bucket": bucket_of(F.col("sale_id"), buckets)}
    )
    entries.distinct().hint("rebalance", "bucket").write.mode("overwrite").partitionBy("buckets", "bucket").parquet(path)


def index_exists(spark: SparkSession, path: str) -> bool:
    """Whether an index has been written at ``path``."""
    try:
        spark.read.schema(INDEX_DDL).parquet(path).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def lookup_days(spark: SparkSession, path: str, sale_ids: DataFrame) -> DataFrame:
    """The day partitions that held any of ``sale_ids`` when the index was built."""
    index = spark.read.schema(INDEX_DDL).parquet(path)
    stored = index.select("buckets").first()
    buckets = stored.buckets if stored else 1
    ids = sale_ids.select("sale_id").distinct().withColumn("bucket", bucket_of(F.col("sale_id"), buckets))
    # At most one row per bucket is broadcast; Spark then skips the other buckets' folders.
    entries = index.join(F.broadcast(ids.select("bucket").distinct()), "bucket", "left_semi")
    return entries.join(ids, ["bucket", "sale_id"], "left_semi").select(*schema.PARTITION_COLUMNS).distinct()
