"""Exact duplicates by exchanging compressed fingerprints instead of texts.

Each partition sorts its documents' short hashes, codes the gaps between them by Golomb's
method and sends every owner its range of the hash space. The owners answer with a bitmap of
the hashes that other partitions sent too. Only documents whose hash occurs twice are then
shuffled with their texts, and compared byte by byte.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vendalake.session import job_folder, shared_folder
from vendalake.sources.tables import read_table

#: Bits of a document's hash that are exchanged: few chance matches up to 10^12 documents.
HASH_BITS = 44


@F.pandas_udf(StringType())
def folded_sha256(texts: pd.Series) -> pd.Series:
    """Hex SHA-256 of UTF-8 texts after lower-casing A-Z; NULL counts as empty."""
    return pd.Series([hashlib.sha256((x or b"").lower()).hexdigest() for x in texts], dtype=object)


def short_hash(sha256: Column) -> Column:
    """The first HASH_BITS bits of a hex digest as a long."""
    return F.conv(F.substring(sha256, 1, HASH_BITS // 4), 16, 10).cast("long")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Ascending ``values`` as Golomb-Rice coded gaps: width, quotients in unary, remainders."""
    gaps = np.diff(values, prepend=0)
    width = int(max(1, values[-1] // len(values))).bit_length() - 1
    quotients = np.zeros(int((gaps >> width).sum()) + len(gaps), np.uint8)
    quotients[np.cumsum((gaps >> width) + 1) - 1] = 1
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    return width, np.packbits(quotients).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``count`` values that ``golomb_encode`` took."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * width).reshape(count, width)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << width) + (bits.astype(np.int64) << np.arange(width)).sum(axis=1))


def owner_shares(hashes: np.ndarray, owners: int) -> list[np.ndarray]:
    """Ascending distinct ``hashes``, cut at the bounds of the owners' equal ranges."""
    bounds = np.arange(1, owners) * ((1 << HASH_BITS) // owners)
    return np.split(hashes, np.searchsorted(hashes, bounds))


def send(owners: int, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's rows (part, hash) to one coded list of distinct hashes for each owner."""
    frames = list(frames)
    if frames:
        rows = pd.concat(frames)
        for owner, share in enumerate(owner_shares(np.unique(rows["hash"]), owners)):
            if len(share):
                low = owner * ((1 << HASH_BITS) // owners)
                width, quotients, remainders = golomb_encode(share - low)
                yield pd.DataFrame({
                    "owner": [owner], "part": [rows["part"].iloc[0]], "size": [len(share)],
                    "width": [width], "quotients": [quotients], "remainders": [remainders],
                })


def answer(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's lists to a bitmap for each sender: the hashes that came from others too."""
    decoded = [golomb_decode(*x) for x in lists[["size", "width", "quotients", "remainders"]].itertuples(index=False)]
    hashes, counts = np.unique(np.concatenate(decoded), return_counts=True)
    repeated = hashes[counts > 1]
    return pd.DataFrame({
        "part": lists["part"], "owner": lists["owner"], "size": lists["size"],
        "bitmap": [np.packbits(np.isin(x, repeated, assume_unique=True)).tobytes() for x in decoded],
    })


def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A partition's rows with ``suspect``: the hash occurs again, here or in another partition."""
    hashes, place, counts = np.unique(rows["hash"], return_inverse=True, return_counts=True)
    bits = [
        np.unpackbits(np.frombuffer(x.bitmap, np.uint8), count=x.size)
        for x in answers.sort_values("owner")[["size", "bitmap"]].itertuples(index=False, name="Answer")
    ]
    repeated = (counts > 1) | np.concatenate(bits).astype(bool)
    return rows[["doc_id", "sha256", "hash"]].assign(suspect=repeated[place])


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Of equal
    texts the row with the largest doc_id stays; rows that share that doc_id all stay, and
    in a group without any doc_id ``keep_id`` is NULL and every row is kept. Other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = (
        texts.select("doc_id", folded_sha256(F.col("text").cast("binary")).alias("sha256"))
        .withColumns({"part": F.spark_partition_id(), "hash": short_hash(F.col("sha256"))})
        .checkpoint()
    )
    lists = rows.select("part", "hash").mapInPandas(
        partial(send, owners), "owner int, part int, size long, width int, quotients binary, remainders binary"
    )
    answers = lists.groupBy("owner").applyInPandas(answer, "part int, owner int, size long, bitmap binary")
    id_type = dict(rows.dtypes)["doc_id"]
    marked = (
        rows.groupBy("part").cogroup(answers.groupBy("part"))
        .applyInPandas(mark, f"doc_id {id_type}, sha256 string, hash long, suspect boolean").checkpoint()
    )
    folder = job_folder(spark, "exact-dedup")
    hashed = texts.withColumn("hash", short_hash(folded_sha256(F.col("text").cast("binary"))))
    hashed.join(marked.where("suspect").select("hash").distinct(), "hash", "left_semi").select(
        "doc_id", F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias("text")
    ).write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")
    # Stored as well, so that the join finds both sides in files and can split a text with many copies.
    suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).write.parquet(f"{folder}/groups")
    verified = suspects.join(spark.read.parquet(f"{folder}/groups"), "text").select("doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))
    alone = marked.where("NOT suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.col("sha256").alias("text_sha256")
    )
    return verified.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.expr("doc_id = keep_id"), F.expr("keep_id IS NULL")).alias("kept"), "text_sha256"
    )


def document_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))
