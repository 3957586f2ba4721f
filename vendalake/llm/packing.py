"""Packing token ids into fixed-length training sequences: concatenate and cut.

All documents' ids form one long row of tokens. A first pass encodes each partition and
numbers its tokens from 0; prefix sums over the partitions' totals then give every document
its place in the whole row. The second pass cuts the row every ``length`` tokens; a document
that crosses a cut leaves a piece on either side. Only the last sequence can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalake.llm.frames import give_back_memory, slices
from vendalake.llm.word_tokens import KEPT_WORDS, WordTokenizer
from vendalake.session import job_folder
from vendalake.sources.tables import read_table


@lru_cache(maxsize=1)
def loaded_tokenizer(path: str, kept_words: int) -> WordTokenizer:
    return WordTokenizer(path, kept_words)


def encode_partition(path: str, end_id: int, kept_words: int, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (part, doc_id, text) with the text's ids and the place of the first in the partition."""
    tokenizer = loaded_tokenizer(path, kept_words)
    end = np.array([end_id], "<u4").tobytes()
    before = 0
    for frame in slices(frames):
        ids = [x + end for x in tokenizer.encode(frame["text"].tolist())]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        places = before + np.cumsum(sizes) - sizes
        before += int(sizes.sum())
        yield pd.DataFrame({"part": frame["part"], "doc_id": frame["doc_id"], "ids": ids, "doc_tokens": sizes, "place": places})
    tokenizer.forget()
    give_back_memory()


def packed_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text",
    kept_words: int = KEPT_WORDS,
) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): one row per piece.

    A piece is ``length`` ids from id ``start`` of its document, as little-endian unsigned
    32-bit integers, and stands at ``offset`` of sequence ``sequence_id``. Each document is
    closed with ``end_id``; NULL and empty texts are that id alone. Every row of ``docs`` is
    packed, rows that repeat a doc_id or have none too. Other columns are ignored, whatever
    their names; an empty table gives no pieces. More ``kept_words`` take memory and save time. The encoded documents are kept in a table
    in the shared folder, so that both passes see the same partitions.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.spark_partition_id().alias("part"), F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    folder = job_folder(spark, "packing")
    texts.mapInPandas(
        partial(encode_partition, tokenizer_path, end_id, kept_words), "part int, doc_id long, ids binary, doc_tokens long, place long"
    ).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_place"))
    # One row per partition of the input: small enough for one task and for every executor.
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_place") + F.col("place"))
    last = F.col("first") + F.col("doc_tokens") - 1

    def piece(sequence):
        low = F.greatest(sequence * length, F.col("first"))
        size = F.least((sequence + 1) * length - 1, last) - low + 1
        start = low - F.col("first")
        return F.struct(
            start.alias("start"), size.alias("length"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
            F.col("doc_tokens"), sequence.alias("sequence_id"), (low - sequence * length).alias("offset"),
        )

    sequences = F.sequence(F.floor(F.col("first") / length), F.floor(last / length))
    return placed.select("doc_id", F.explode(F.transform(sequences, piece)).alias("piece")).select("doc_id", "piece.*")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) from pieces: the sequences themselves, ids as in the pieces."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda so_far, piece: F.concat(so_far, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens; ids as their CRC-32.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default environment variable TOKENIZER_DIR names it.
    """
    return packed_digests(read_table(spark, source_dir, "documents"), tokenizer_dir)


def packed_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``packed_pieces`` with the CRC-32 of their ids in place of the ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(docs, path, kept_words=300_000).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
