"""Near duplicates by SimHash, compared bit plane by bit plane.

A document's fingerprint is the majority vote of its word shingles' hashes. Fingerprints
that share blocks meet in tiles of bounded size. A tile stores its fingerprints as 64 bit
planes, 64 fingerprints to a machine word, so that one XOR compares a bit of 64 of them and a
carry-save counter adds up their distances. Words in which every distance is past the
radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.llm.blocks import block_keys, by_group, groups, tiles
from vendalake.llm.frames import slices
from vendalake.llm.graph import smallest_labels
from vendalake.operators.graph import connected_components
from vendalake.session import shared_folder
from vendalake.sources.tables import read_table

#: Hashes whose bits are counted at once, which bounds the memory for a very long text.
VOTES_AT_ONCE = 1 << 18
#: Fingerprints compared with a whole tile at once.
QUERIES_AT_ONCE = 256
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the 64-bit ``hashes``; 0 without any."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES_AT_ONCE):
        rows = hashes[start : start + VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, cut at ASCII white space, repeats counted.

    Fewer words than a shingle has are hashed as one; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), joined), np.uint64, len(words) - size + 1)
    return majority(hashes)


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed long (same bits)."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = [text_fingerprint(x, shingle) for some in slices([texts]) for x in some]
        return pd.Series(found, dtype=np.uint64).astype(np.int64)

    return fingerprint(text.cast("binary"))


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all of one or more fingerprints at most ``radius`` bits apart."""
    count = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(count, 8), axis=1, bitorder="little")
    lanes = np.zeros((64, -(-count // 64) * 64), np.uint8)
    lanes[:, :count] = bits.T
    planes = np.packbits(lanes, axis=1, bitorder="little").view("<u8")
    flips = np.where(bits, ALL, np.uint64(0))
    levels = radius.bit_length()
    start_at = (1 << levels) - 1 - radius  # a counter that starts here overflows just past the radius
    found = []
    for first in range(0, count, QUERIES_AT_ONCE):
        queries = np.arange(first, min(count, first + QUERIES_AT_ONCE))
        query, word = (x.ravel() for x in np.meshgrid(queries, np.arange(first // 64, planes.shape[1]), indexing="ij"))
        far = np.zeros(len(query), np.uint64)
        counters = [np.full(len(query), ALL if start_at >> i & 1 else 0, np.uint64) for i in range(levels)]
        for bit in range(64):
            carry = planes[bit, word] ^ flips[query, bit]
            for counter in counters:
                both = counter & carry
                counter ^= carry
                carry = both
            far |= carry
            if bit % 8 == 7:
                near = far != ALL
                query, word, far, counters = query[near], word[near], far[near], [x[near] for x in counters]
        lanes_near = np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = lanes_near.nonzero()
        i, j = query[row], word[row] * 64 + lane
        later = (i < j) & (j < count)
        found.append((i[later], j[later]))
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def tile_links(radius: int, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each tile (fingerprint, node): links that connect what its close pairs connect."""
    for tile in groups(frames):
        nodes = tile["node"].to_numpy()
        labels = smallest_labels(len(nodes), *close_pairs(tile["fingerprint"].to_numpy().view(np.uint64), radius))
        linked = labels != np.arange(len(nodes))
        if linked.any():
            yield pd.DataFrame({"a": nodes[labels[linked]], "b": nodes[linked]})


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` (fingerprint, node: long; distinct) to (node, component) for linked nodes."""
    shared = prints.withColumn("key", F.explode(block_keys(F.col("fingerprint"), radius))).select("fingerprint", "node", "key")
    dealt = by_group(tiles(shared, ["key"], "fingerprint"), ["key", "tile"])
    found = dealt.select("group", "fingerprint", "node").mapInPandas(partial(tile_links, radius), "a long, b long")
    return connected_components(found)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint: 16 hex digits, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links. Equal fingerprints are
    compared once, whatever their number. NULL and blank texts have fingerprint 0 and link
    like any other. Rows that repeat a doc_id are in one component if their texts are
    close; a fingerprint found only on rows without doc_id has a NULL component. Other columns are ignored,
    whatever their names; an empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    prints = docs.select(F.col(id_column).alias("doc_id"), simhash(F.col(text_column), shingle).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    linked = link_fingerprints(firsts.where("node IS NOT NULL"), radius)
    component = firsts.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 3-word shingles, at most 2 bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"), shingle=3, radius=2)
