"""Language identification by the nearest centroid.

A text is a vector of hashed letter n-grams, weighted by TF-IDF, centred and of length 1. Each
language has several centroids, found by clustering a sample of its texts. A text gets the
language of the centroid with the highest cosine, and is rejected when even that is low.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalake.llm.frames import slices
from vendalake.sources.tables import read_table

#: Places that the n-grams are hashed to.
SIZE = 1 << 13
#: Characters counted at once, which bounds the memory for a very long text.
CHARS_AT_ONCE = 1 << 20
#: Texts whose vectors are held at once.
TEXTS_AT_ONCE = 256
#: A text with n-grams at so many places is long enough to be held to the higher score.
MANY_PLACES = 150
SPACE = ord(" ")


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    folded = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (char := chr(code)).isalpha():
            folded[code] = ord(char.lower()[0])
    return folded


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of a text's letter bigrams and trigrams by hash; runs of other characters are one space.

    All zero if there is no letter.
    """
    counts = np.zeros(SIZE)
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    for start in range(0, len(codes), CHARS_AT_ONCE):
        folded = letters()[codes[start : start + CHARS_AT_ONCE]]
        folded = np.concatenate([[SPACE], folded, [SPACE]]).astype(np.uint32)
        folded = folded[np.concatenate([[True], (folded[1:] != SPACE) | (folded[:-1] != SPACE)])]
        if len(folded) > 2:
            pairs = folded[:-1] * np.uint32(0x9E3779B1) + folded[1:] * np.uint32(0x85EBCA77)
            triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + folded[2:]
            for grams in (pairs, triples):
                counts += np.bincount((grams ^ grams >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(19), minlength=SIZE)
    return counts


def unit_vectors(texts: Iterable[str | None], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1, with damped counts; zero for texts without letters.

    They are centred, since a long text in any language has n-grams at most places by chance.
    """
    vectors = np.array([np.log1p(ngram_counts(text)) * idf for text in texts], np.float32).reshape(-1, SIZE)
    vectors -= vectors.mean(axis=1, keepdims=True)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def count_documents(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For a partition of texts: the number that hold each n-gram, and at place -1 the number in all."""
    held, texts = np.zeros(SIZE, np.int64), 0
    for frame in slices(frames):
        texts += len(frame)
        for text in frame["text"]:
            held += ngram_counts(text) > 0
    yield pd.DataFrame({"place": np.arange(-1, SIZE), "texts": [texts, *held]})


def cluster(idf: np.ndarray, clusters: int, sample: pd.DataFrame) -> pd.DataFrame:
    """One language's sample (lang, text) to at most ``clusters`` centroids, by spherical k-means."""
    vectors = unit_vectors(sample.sort_values("text")["text"], idf)
    vectors = vectors[vectors.any(axis=1)]
    if not len(vectors):
        return pd.DataFrame({"lang": [], "centroid": []})
    centroids = vectors[:1]
    while len(centroids) < min(clusters, len(vectors)):  # start with texts far from each other
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": list(centroids)})


class LanguageModel(NamedTuple):
    """Centroids (one row each), their languages, and the n-grams' weights."""

    languages: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame, clusters: int = 4, sample_size: int = 400) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without a language or text are left out.

    The n-grams' weights come from all rows. The centroids come from a sample of at most
    ``sample_size`` different texts of each language, chosen by hash. The driver gets one weight for each
    n-gram place and ``clusters`` vectors for each language.
    """
    rows = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.select("text").mapInPandas(count_documents, "place int, texts long").groupBy("place").agg(F.sum("texts").alias("texts"))
    held = np.array([r.texts for r in counts.orderBy("place").collect()] or [0] * (SIZE + 1))
    idf = np.log((1 + held[0]) / (1 + held[1:])) + 1
    # One row for each language: small enough for every executor.
    share = rows.groupBy("lang").agg((F.lit(2.0 * sample_size) / F.approx_count_distinct("text")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    drawn = rows.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text").distinct().withColumn("draw", draw)
    order = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = drawn.withColumn("place", order).where(F.col("place") <= sample_size).select("lang", "text")
    found = sample.groupBy("lang").applyInPandas(lambda texts: cluster(idf, clusters, texts), "lang string, centroid array<float>")
    centroids = found.orderBy("lang").collect()
    return LanguageModel(
        np.array([r.lang for r in centroids], object), np.array([r.centroid for r in centroids], np.float32).reshape(-1, SIZE), idf
    )


def identify(text: Column, model: LanguageModel, reject_below: float = 0.1, reject_long_below: float = 0.25) -> Column:
    """Struct (lang, score, rejected) for a text column.

    ``score`` is the cosine to the nearest centroid, from 0 to 1; under ``reject_below`` the
    text is too far from every language and is rejected. Texts with many different n-grams score higher in
    their own language, and are rejected under ``reject_long_below``: that tells related languages apart. NULL texts and texts without a
    letter are ``und`` with score 0 and rejected, and so is every text if the model knows no language.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for some in slices([texts], TEXTS_AT_ONCE):
            vectors = unit_vectors(some, model.idf)
            cosines = np.column_stack([np.full(len(vectors), -1.0), vectors @ model.centroids.T])
            best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), 0)
            score = np.clip(np.where(best > 0, cosines.max(axis=1), 0), 0, 1).astype(float)
            # Places without n-grams all have the lowest value.
            places = (vectors > vectors.min(axis=1, keepdims=True)).sum(axis=1)
            rejected = score < np.where(places < MANY_PLACES, reject_below, reject_long_below)
            found.append(pd.DataFrame({"lang": np.append("und", model.languages)[best], "score": score, "rejected": rejected}))
        return pd.concat(found) if found else pd.DataFrame({"lang": [], "score": [], "rejected": []})

    return nearest(text)


def predict_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(doc_id, held_out, lang_pred, score, rejected) for every row of ``docs``.

    Rows whose CRC-32 of doc_id leaves 2 when divided by 4 are held out: the model never learns from
    them. Repeated rows are predicted each; a row without doc_id is not held out. Other columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"),
        F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"),
    )
    model = fit_languages(rows.where("NOT held_out"))
    return rows.select("doc_id", "held_out", identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table."""
    return predict_languages(read_table(spark, source_dir, "documents"))
