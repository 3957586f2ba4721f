"""Document fingerprints by SimHash, and the block tables that search them.

A document's terms are its pairs of neighbouring words. Each term's hash votes on 64 bits,
with the term's length as its weight, since long terms say more about a text than short ones;
a bit is set where the votes for it outweigh those against. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalake.llm.blocks import block_keys
from vendalake.session import shared_folder
from vendalake.sources.tables import read_table


def terms(text: Column) -> Column:
    """Pairs of neighbouring words (a, b) of a text; the last word also stands alone, with b NULL."""
    words = F.split(F.lower(text), r"\s+")
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint: long), one row for each combination of ``keys``; NULL texts count as empty."""
    term = texts.select(*keys, F.explode(terms(F.coalesce(F.col(text), F.lit("")))).alias("term"))
    weight = F.length("term.a") + F.coalesce(F.length("term.b"), F.lit(0))
    hashed = term.select(*keys, F.xxhash64("term.a", "term.b").alias("hash"), weight.cast("long").alias("weight"))
    votes = hashed.groupBy(*keys).agg(
        F.sum("weight").alias("all"),
        *(F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(1)) * F.col("weight")).alias(f"bit{bit}") for bit in range(64)),
    )
    bits = [F.shiftleft((2 * F.col(f"bit{bit}") > F.col("all")).cast("long"), bit) for bit in range(64)]
    while len(bits) > 1:
        bits = [low.bitwiseOR(high) for low, high in zip(bits[::2], bits[1::2])]
    return votes.select(*keys, bits[0].alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / 64


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (query_id, doc_id, distance) at most ``radius`` bits apart.

    Both inputs are (doc_id, fingerprint). Every fingerprint lies in several block tables, each
    keyed by other bits; two close ones share a key in at least one. Rows without a
    fingerprint match nothing.
    """
    def keyed(rows: DataFrame, id_name: str, print_name: str) -> DataFrame:
        return rows.select(
            F.col("doc_id").alias(id_name), F.col("fingerprint").alias(print_name),
            F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"),
        )

    distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("found")))
    return (
        keyed(queries, "query_id", "asked").join(keyed(prints, "doc_id", "found"), "key")
        .where(distance <= radius).select("query_id", "doc_id", distance.alias("distance")).distinct()
    )


def range_bounds(texts: DataFrame) -> list:
    """The largest doc_id of each of as many ranges as there are shuffle partitions, in descending order."""
    order = F.col("doc_id").desc()
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = texts.select("doc_id").where("doc_id IS NOT NULL").repartitionByRange(parts, order).withColumn("range", F.spark_partition_id())
    return [row.first for row in ranges.groupBy("range").agg(F.max("doc_id").alias("first")).orderBy("range").collect()]


def with_next(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text) with those of the next document by descending doc_id; the first follows the last.

    Rows are shuffled once, by range of doc_id. The first document of a range is also sent to the end of
    the range before it, where it is only looked at. Rows without doc_id have no next document.
    """
    bounds = range_bounds(texts)
    firsts = F.array(*map(F.lit, bounds)) if bounds else F.expr("array()")
    own = F.size(F.filter(firsts, lambda first: first >= F.col("doc_id")))
    before = F.when(F.col("doc_id").isin(bounds), F.when(own == 1, len(bounds)).otherwise(own - 1))
    spread = -F.pmod(F.xxhash64("text"), F.lit(1024))  # rows without doc_id need no company
    place = lambda part, is_guest: F.struct(part.cast("long").alias("range"), F.lit(is_guest).alias("is_guest"))
    placed = texts.withColumn("place", F.explode(F.array_compact(F.array(
        place(F.when(F.col("doc_id").isNull(), spread).otherwise(own), False), F.when(before.isNotNull(), place(before, True)),
    )))).select("doc_id", "text", "place.*")
    ranked = placed.withColumn("rank", F.dense_rank().over(Window.partitionBy("range").orderBy("is_guest", F.col("doc_id").desc())))
    following = Window.partitionBy("range").orderBy("rank").rangeBetween(1, 1)
    return ranked.select(
        "doc_id", "text", "is_guest", F.max("doc_id").over(following).alias("next_id"), F.max("text").over(following).alias("next_text")
    ).where("NOT is_guest").drop("is_guest")


def close_counts(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, close): for distinct ``prints`` (fingerprint), how many others are at most ``radius`` bits apart."""
    known = prints.select(F.col("fingerprint").alias("doc_id"), "fingerprint")
    return close_fingerprints(known, known, radius).groupBy(F.col("query_id").alias("fingerprint")).agg(F.count_if(F.col("distance") > 0).alias("close"))


def fingerprint_report(docs: DataFrame, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints follow the text: each document's beside those of an edited copy and of the next document.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, close_fingerprints). The edited copy has its last third replaced by the start of the next document
    in descending doc_id; the first document follows the last. ``close_fingerprints`` counts the
    other fingerprints at most ``radius`` bits away, whatever their number of documents. NULL texts count as empty.
    Rows that repeat both doc_id and text give one row; where texts differ under one doc_id,
    each gets a row. Rows without doc_id have no next document and NULL where it is needed. Other
    columns are ignored, whatever their names; an empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3)
    edited = F.concat(F.left("text", F.length("text") - third), F.left("next_text", third))
    keys = ["doc_id", "next_id", "version", "n_chars", "edited_sha256"]
    versions = with_next(texts).withColumn("edited", edited).select(
        "doc_id", "next_id", F.xxhash64("text").alias("version"), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(
            F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
            F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")),
        )).alias("copy"),
    ).select(*keys, "copy.*")
    prints = fingerprints(versions, [*keys, "is_edited"])
    both = prints.groupBy(*keys).agg(
        F.max(F.expr("IF(is_edited, NULL, fingerprint)")).alias("own"), F.max(F.expr("IF(is_edited, fingerprint, NULL)")).alias("edited")
    ).checkpoint()
    next_prints = both.groupBy(F.col("doc_id").alias("next_id")).agg(F.max("own").alias("next"))
    close = close_counts(both.select(F.col("own").alias("fingerprint")).distinct(), radius).withColumnRenamed("fingerprint", "own")
    text_form = lambda name: F.lower(F.lpad(F.hex(name), 16, "0"))
    return both.join(next_prints, "next_id", "left").join(close, "own").select(
        "doc_id", "n_chars", "edited_sha256", text_form("own").alias("fingerprint"),
        F.when(F.col("edited_sha256").isNotNull(), text_form("edited")).alias("edited_fingerprint"),
        F.when(F.col("edited_sha256").isNotNull(), likeness("own", "edited")).alias("near_edited"), likeness("own", "next").alias("near_next"),
        F.col("close").alias("close_fingerprints"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_report(read_table(spark, source_dir, "documents"))
