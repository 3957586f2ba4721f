"""From raw documents to packed training sequences.

Documents in no known language go; lines said before are cut; of near duplicates one stays;
and what is left becomes sequences of token ids. Each stage takes (spark, docs, source_dir)
and works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.llm.language import fit_languages, identify
from vendalake.llm.line_dedup import dedup_lines
from vendalake.llm.near_dedup import near_duplicates
from vendalake.llm.packing import packed_pieces
from vendalake.session import job_folder
from vendalake.sources.tables import read_table


def with_changes(rows: DataFrame, columns: list[str], changes: dict[str, Column]) -> DataFrame:
    """The columns of struct ``row``, those in ``changes`` replaced where they exist."""
    return rows.select(*(changes.get(name, F.col("row")[name]).alias(name) for name in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents near enough to a language that ``lang`` names somewhere; ``lang`` becomes the one found."""
    found = docs.select(F.struct("*").alias("row"), identify(F.col("text"), fit_languages(docs)).alias("language"))
    return with_changes(found.where("NOT language.rejected"), docs.columns, {"lang": F.col("language.lang")})


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document, without the lines that an earlier one has; ``n_chars`` is counted anew."""
    return with_changes(dedup_lines(docs), docs.columns, {"text": F.col("text"), "n_chars": F.length("text").cast("long")})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id; rows without one come last."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    groups = near_duplicates(rows.select("key", "row.text"), shingle=3, radius=2, id_column="key")
    member = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = rows.select("key", "row.doc_id").distinct()
    first = F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    keep = member.join(ids, "key").groupBy("component_id").agg(first.alias("key"))
    return rows.dropDuplicates(["key"]).join(keep, "key", "left_semi").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 token ids."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; each stage's rows are stored before the next reads them."""
    folder = job_folder(spark, "corpus")
    rows = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, rows, source_dir).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
    return rows
