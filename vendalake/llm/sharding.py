"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. It starts with one shard
for everything; a shard over the byte limit, and only that, is split by its next bit until
every shard fits. Sizes are summed for many bits at a time, so that each round over the documents
settles up to BITS_AT_ONCE splits. All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.session import job_folder, shared_folder
from vendalake.sources.tables import read_table

#: Levels of the directory that one round over the documents settles.
BITS_AT_ONCE = 12
#: Leading bits that come from the key; the others tell apart the rows that share a key.
KEY_BITS = 40


def address(key: Column) -> Column:
    """64 characters 0 and 1: hash bits of ``key``, then of the row's number.

    The row number depends on how the input is partitioned, so store the rows before use.
    """
    row_mask = (1 << 64 - KEY_BITS) - 1
    of_key = F.xxhash64(key).bitwiseAND(F.lit(~row_mask))
    of_row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(row_mask))
    return F.lpad(F.bin(of_key.bitwiseOR(of_row)), 64, "0")


def place(rows: DataFrame, limit: int) -> DataFrame:
    """Add ``shard`` (leading address bits) and ``shard_bytes`` to stored rows (address, bytes, ...).

    A shard is over ``limit`` only when a single row is, or rows that share all 64 bits.
    """
    placed, depth, open_rows = [], 0, rows
    while depth < 64 and not open_rows.isEmpty():
        end = min(64, depth + BITS_AT_ONCE)
        cell = F.substring("address", 1, end)
        cells = open_rows.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        levels = cells.withColumn("level", F.explode(F.sequence(F.lit(depth), F.lit(end)))).withColumn("shard", F.expr("left(cell, level)"))
        sizes = levels.groupBy("level", "shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fits = sizes.where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | (F.col("level") == 64)).drop("rows")
        settled = (
            levels.select("cell", "level", "shard").join(fits, ["level", "shard"])
            .groupBy("cell").agg(F.min(F.struct("level", "shard", "shard_bytes")).alias("found"))
            .select("cell", "found.shard", "found.shard_bytes").checkpoint()
        )
        here = open_rows.withColumn("cell", cell)
        placed.append(here.join(settled, "cell").drop("cell"))
        open_rows = here.join(settled, "cell", "left_anti").drop("cell")
        depth = end
    return reduce(DataFrame.unionByName, placed) if placed else rows.withColumns({"shard": F.lit(""), "shard_bytes": F.lit(0).cast("long")})


def text_bytes(text_column: str) -> Column:
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")


def shard_documents(docs: DataFrame, limit: int = 16 << 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, bytes, shard, shard_bytes) for every row of ``docs``.

    ``bytes`` is the text's size in UTF-8, 0 for NULL; ``shard`` the hash bits that name the
    shard (empty: the only one) and ``shard_bytes`` the sum over its documents, at most ``limit``
    unless one document alone is larger. Rows that repeat a doc_id or have none are spread by
    their row number. Other columns are ignored, whatever their names; an empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), text_bytes(text_column).alias("bytes"), address(F.col(id_column)).alias("address"))
    return place(rows.checkpoint(), limit).select("doc_id", "bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = 16 << 20, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``docs`` with all columns as Parquet under ``path``, one folder ``shard=b<bits>`` for each shard.

    A column ``shard`` of ``docs`` gives way to the new one.
    """
    spark = docs.sparkSession
    stored = job_folder(spark, "sharding")
    docs.select(
        F.struct("*").dropFields("shard").alias("row"), text_bytes(text_column).alias("bytes"), address(F.col(id_column)).alias("address")
    ).write.parquet(stored)
    placed = place(spark.read.parquet(stored), limit).withColumn("shard", F.concat(F.lit("b"), "shard"))
    placed.select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of at most 16 MB of text for the whole ``documents`` table."""
    return shard_documents(read_table(spark, source_dir, "documents"))
