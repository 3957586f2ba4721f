"""Daily sale counts and revenue kept up to date from a stream of surviving pulls.

Each micro-batch brings the new surviving pull of every sale id whose survivor changed.
The batch turns into signed deltas per sale date: +1 and +amount for the new pull, -1
and -amount for the pull it replaces. The replaced pulls are looked up in a survivors log
partitioned by ``bucket`` (a hash of the sale id) and ``batch_id``: only the touched
buckets are read, and only versions written by earlier batches count. The daily table is
small (one row per sale date) and is kept as one version per batch; a batch adds its
deltas to the latest earlier version. A replayed batch therefore recomputes exactly what
its first attempt wrote, so restarts neither lose nor double anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalake.functions.money import TOTAL

SURVIVOR_DDL = "sale_id BIGINT, sale_date DATE, amount DECIMAL(10,2), bucket INT, batch_id BIGINT"
DAILY_DDL = (
    "sale_date DATE, sale_count BIGINT, revenue_sum DECIMAL(20,2), amounts BIGINT, batch_id BIGINT"
)
DEFAULT_BUCKETS = 16


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("sale_id"), F.lit(buckets)).cast("int")


def initialise(spark: SparkSession, folder: str) -> None:
    """Create the empty survivors log and daily table (kept as they are on a restart)."""
    spark.createDataFrame([], SURVIVOR_DDL).write.mode("ignore").partitionBy("bucket", "batch_id").parquet(
        f"{folder}/survivors"
    )
    spark.createDataFrame([], DAILY_DDL).write.mode("ignore").partitionBy("batch_id").parquet(f"{folder}/daily")


def _latest_daily_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    versions = spark.read.schema(DAILY_DDL).parquet(f"{folder}/daily").where(F.col("batch_id") < batch_id)
    latest = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def apply_batch(
    spark: SparkSession, folder: str, survivors: DataFrame, batch_id: int, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Fold one micro-batch of new survivors (sale_id, sale_date, amount) into the daily table."""
    new = survivors.select("sale_id", "sale_date", "amount").withColumn("bucket", _bucket(buckets))
    new = new.persist()
    try:
        touched = new.select("bucket").distinct()
        log = spark.read.schema(SURVIVOR_DDL).parquet(f"{folder}/survivors")
        earlier = log.join(F.broadcast(touched), "bucket", "left_semi").where(F.col("batch_id") < batch_id)
        last = Window.partitionBy("sale_id").orderBy(F.col("batch_id").desc())
        replaced = (
            earlier.join(new.select("sale_id"), "sale_id", "left_semi")
            .withColumn("_n", F.row_number().over(last))
            .where(F.col("_n") == 1)
        )
        deltas = new.select(
            "sale_date", F.lit(1).alias("d_count"), F.col("amount").alias("d_sum"),
            F.col("amount").isNotNull().cast("int").alias("d_amounts"),
        ).unionByName(
            replaced.select(
                "sale_date", F.lit(-1).alias("d_count"), (-F.col("amount")).alias("d_sum"),
                (-F.col("amount").isNotNull().cast("int")).alias("d_amounts"),
            )
        ).groupBy("sale_date").agg(
            F.sum("d_count").alias("d_count"), F.sum("d_sum").alias("d_sum"), F.sum("d_amounts").alias("d_amounts")
        )
        previous = _latest_daily_before(spark, folder, batch_id)
        joined = previous.join(deltas, previous["sale_date"].eqNullSafe(deltas["sale_date"]), "full_outer")
        updated = joined.select(
            F.coalesce(previous["sale_date"], deltas["sale_date"]).alias("sale_date"),
            (F.coalesce("sale_count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).cast("bigint").alias("sale_count"),
            (F.coalesce("revenue_sum", F.lit(0)) + F.coalesce("d_sum", F.lit(0))).try_cast(TOTAL).alias("revenue_sum"),
            (F.coalesce("amounts", F.lit(0)) + F.coalesce("d_amounts", F.lit(0))).cast("bigint").alias("amounts"),
        ).where(F.col("sale_count") > 0)
        (
            updated.withColumn("batch_id", F.lit(batch_id))
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{folder}/daily")
        )
        (
            new.withColumn("batch_id", F.lit(batch_id))
            .repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id")
            .parquet(f"{folder}/survivors")
        )
    finally:
        new.unpersist()


def current_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The latest daily table: sale_date, sale_count, revenue (NULL when no amount)."""
    versions = spark.read.schema(DAILY_DDL).parquet(f"{folder}/daily")
    latest = versions.agg(F.max("batch_id")).scalar()
    return (
        versions.where(F.col("batch_id") == latest)
        .select(
            "sale_date",
            "sale_count",
            F.when(F.col("amounts") > 0, F.col("revenue_sum")).alias("revenue"),
        )
        .orderBy(F.col("sale_date").asc_nulls_last())
    )
