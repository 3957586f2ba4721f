"""Candidates for close 64-bit fingerprints: shared blocks, and large groups dealt in tiles.

Two fingerprints that differ in at most ``radius`` bits, cut into ``radius + 2`` blocks,
agree on at least two whole blocks. One table for each choice of two blocks therefore finds
every close pair by equality. With radius 2 a table's key has 32 bits, so unrelated
fingerprints hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_masks(radius: int) -> list[int]:
    """A 64-bit mask (as a signed long) for each choice of two out of ``radius + 2`` blocks."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(blocks, 2)]


def block_keys(fingerprint: Column, radius: int) -> Column:
    """The keys under which the block tables hold a fingerprint, hashed with the table's number: array of long."""
    return F.array(*(
        F.xxhash64(F.lit(table), fingerprint.bitwiseAND(F.lit(mask))) for table, mask in enumerate(block_masks(radius))
    ))


def group_sizes(rows: DataFrame, keys: list[str], spread: str) -> DataFrame:
    """How many rows (``size``) share each of ``keys``.

    Keys with a single row are left out, and so are those under which the very same rows meet as
    under a smaller one.
    """
    members = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64(spread)).alias("members")).where("size > 1")
    return members.groupBy("size", "members").agg(F.min(F.struct(*keys)).alias("keys")).select("keys.*", "size")


def tiles(rows: DataFrame, keys: list[str], spread: str, limit: int = 2048) -> DataFrame:
    """Deal rows that share ``keys`` into tiles (``tile``: low, high) in which all of them meet.

    Rows alone under their key are left out, and so are keys under which the very same rows meet
    as under another. A group of more than ``limit`` rows is cut by
    the hash of column ``spread`` into parts of about that size, and each two parts meet in
    a tile of their own, so that no task gets a whole large group.
    """
    parts = F.ceil(F.col("size") / limit)
    return (
        rows.join(group_sizes(rows, keys, spread), keys)
        .withColumn("part", F.pmod(F.xxhash64(spread), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("tile", F.struct(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
        .drop("size", "part", "other")
    )


def by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with equal ``keys`` side by side in one partition, marked by ``group``, for ``groups``."""
    return rows.withColumn("group", F.xxhash64(*keys)).repartition("group").sortWithinPartitions("group")


def whole_groups(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames that end where a run of equal ``group`` does."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        group = frame["group"].to_numpy()
        changes = np.flatnonzero(group[1:] != group[:-1]) + 1
        last = changes[-1] if len(changes) else 0
        if last:
            yield frame.iloc[:last]
        rest = frame.iloc[last:]
    if rest is not None and len(rest):
        yield rest


def groups(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One frame for each run of equal ``group``."""
    for frame in whole_groups(frames):
        group = frame["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), len(group)]
        for start, end in zip(cuts, cuts[1:]):
            yield frame.iloc[start:end]


def pairs_in_groups(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in one ``group`` (equal values side by side).

    All groups are paired at once: each row with the next, then with the one after that, and so on.
    """
    left = np.arange(len(group) - 1)
    step = 1
    while len(left := left[group[left] == group[left + step]]):
        yield left, left + step
        step += 1
        left = left[left + step < len(group)]
