"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.session import shared_folder

#: Links that one task can follow to their ends; as long as more are left, nodes are merged across the cluster.
LAST_LINKS = 1 << 18


def smallest_labels(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 linked by left[i]-right[i]: the smallest node each one reaches."""
    labels = np.arange(count)
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(lower := labels[labels], labels):
            labels = lower


def follow_links(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b) to (node, to: the smallest node reachable by them)."""
    links = np.concatenate([np.zeros((0, 2), np.int64), *(frame.to_numpy() for frame in frames)])
    nodes, ends = np.unique(links, return_inverse=True)
    yield pd.DataFrame({"node": nodes, "to": nodes[smallest_labels(len(nodes), *ends.reshape(-1, 2).T)]})


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to (node, component): the smallest node reachable from each.

    Every round each node joins the neighbour (or itself) that ranks first under that
    round's hash, and the links between the merged nodes go to the next round. The hashed
    ranks shrink chains as fast as stars, so the rounds grow with the logarithm of the
    graph. They end when at most ``LAST_LINKS`` links are left: one task follows these, which
    saves the many rounds that the last few nodes would take. Links and merges stay in
    checkpointed tables; the driver only learns how many links are left. NULL ends and
    self-links are ignored; no links give no rows.
    """
    shared_folder(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    merges = []
    while links.count() > LAST_LINKS:
        ends = links.select(F.explode(F.array(*(
            F.struct(F.col(node).alias("node"), F.struct(F.xxhash64(to, F.lit(len(merges))).alias("rank"), F.col(to).alias("to")).alias("best"))
            for node in "ab" for to in "ab"
        ))).alias("end")).select("end.*")
        merge = ends.groupBy("node").agg(F.min("best").alias("best")).select("node", F.col("best.to").alias("to")).checkpoint()
        merges.append(merge)
        from_a, from_b = (merge.select(F.col("node").alias(x), F.col("to").alias(f"{x}_to")) for x in "ab")
        links = (
            links.join(from_a, "a").join(from_b, "b")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
    last = links.coalesce(1).mapInPandas(follow_links, "node long, to long").checkpoint()
    if not merges:
        return last.withColumnRenamed("to", "component")
    merged = reduce(
        lambda so_far, merge: so_far.join(merge.withColumnRenamed("node", "root"), "root", "left")
        .select("node", F.coalesce("to", "root").alias("root")),
        [*merges, last],
        nodes.withColumn("root", F.col("node")),
    )
    merged = merged.checkpoint()
    smallest = merged.groupBy("root").agg(F.min("node").alias("component"))
    return merged.join(smallest, "root").select("node", "component")
