"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Each row's digest is a leaf. The leaves of a group (a language, say) form a tree in which every
eight neighbours become one node, and the groups' roots form the dataset's tree in the same way.
Rows are numbered within their group and worked on in blocks of neighbours that form whole
subtrees. A block's parents keep a copy of their hash state before each child, so that the root
after a change of one row takes up the matching states and hashes only the new digest and
what stands to its right.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from vendalake.session import shared_folder
from vendalake.sources.tables import read_table

#: Children of a node.
ARITY = 8
#: Levels of a block, which thus has up to 4096 rows.
BLOCK_LEVELS = 4
#: ``monotonically_increasing_id`` counts a partition's rows in so many bits.
ROW_BITS = 33


def row_digest(values: Iterable[Column]) -> Column:
    """Hex SHA-256 of a row: each value as its length in bytes, a colon and its text, or a dash for NULL."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text)), 256)


class Subtree:
    """The nodes over neighbouring digests, up to the one above all of them."""

    def __init__(self, digests: Iterable[str], levels: int) -> None:
        nodes = [digest.encode() for digest in digests]
        self.levels: list[list[tuple]] = []
        for _ in range(levels):
            level, parents = [], []
            for first in range(0, len(nodes), ARITY):
                siblings, state, place = b"".join(nodes[first : first + ARITY]), hashlib.sha256(), 0
                for node in nodes[first : first + ARITY]:
                    level.append((state.copy(), siblings[:place], siblings[place + len(node) :]))
                    state.update(node)
                    place += len(node)
                parents.append(state.hexdigest().encode())
            self.levels.append(level)
            nodes = parents
        self.root = nodes[0].decode()

    def path(self, place: int) -> list[tuple]:
        """From the digest at ``place`` upwards: the parent's state before it, and its siblings left and right."""
        return [level[place // ARITY**i] for i, level in enumerate(self.levels)]


def folded(digest: str, path: list[tuple]) -> str:
    """The root when ``digest`` stands at the start of ``path``."""
    node = digest.encode()
    for before, _, right in path:
        state = before.copy()
        state.update(node)
        state.update(right)
        node = state.hexdigest().encode()
    return node.decode()


def height(size: int, levels: int) -> int:
    """The levels of a block in a tree over ``size`` nodes."""
    return next((level for level in range(levels) if ARITY**level >= size), levels)


def block_tree(levels: int, block: pd.DataFrame) -> Subtree:
    return Subtree(block["digest"], height(int(block["size"].iloc[0]), levels))


def block_root(levels: int, block: pd.DataFrame) -> pd.DataFrame:
    """A block (tree, size, place, digest) to its root, which is a node among those of the other blocks."""
    block, width = block.sort_values("place"), ARITY**levels
    return block[["tree"]].head(1).assign(
        size=-(-block["size"].iloc[0] // width), place=block["place"].iloc[0] // width, digest=block_tree(levels, block).root
    )


def block_paths(levels: int, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """A block's nodes with their siblings up to the top, those of the block's own root (``above``) included."""
    block = block.sort_values("place")
    subtree = block_tree(levels, block)
    paths = [
        [{"left": left, "right": right} for _, left, right in subtree.path(place)] + list(above["path"].iloc[0]) for place in range(len(block))
    ]
    return block.assign(subroot=above["subroot"].iloc[0], path=pd.Series(paths, index=block.index, dtype=object))


def block_proofs(levels: int, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """A block of leaves with their proofs, and the root that each one's replacement leads to."""
    block = block.sort_values("place")
    subtree = block_tree(levels, block)
    higher = [(hashlib.sha256(step["left"]), bytes(step["left"]), bytes(step["right"])) for step in above["path"].iloc[0]]
    paths = [subtree.path(place) + higher for place in range(len(block))]
    return pd.DataFrame({
        "id": block["id"].array, "leaf": block["digest"].array, "subroot": above["subroot"].iloc[0], "root": folded(subtree.root, higher),
        "proof": [b"".join(left + right for _, left, right in path).decode() for path in paths],
        "folded_root": [folded(digest, path) for digest, path in zip(block["replacement"], paths)],
    })


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are sorted in ranges, so a large tree takes many tasks. Each range counts its own rows,
    and what the ranges before hold of the same tree is added.
    """
    order = [F.col("tree").asc_nulls_first(), *order]
    counted = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    counted = counted.withColumn("part", F.shiftright("row", ROW_BITS))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        F.col("tree").alias("in_tree"), F.col("part").alias("in_part"), F.sum("rows").over(whole).alias("size"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    same = counted["tree"].eqNullSafe(parts["in_tree"]) & (counted["part"] == parts["in_part"])
    return counted.join(parts, same).select(*rows.columns, "size", (F.col("row") + F.col("shift")).alias("place"))


def block_of(place: str, levels: int) -> Column:
    return F.floor(F.col(place) / ARITY**levels).alias("block")


def grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (tree, size, place, digest, ...), above them the roots of their blocks, and so on until each tree has one node."""
    passes = [nodes.checkpoint()]
    while len(passes) == 1 or not passes[-1].where("size > 1").isEmpty():
        blocks = passes[-1].select("tree", "size", "place", "digest").groupBy("tree", block_of("place", levels))
        passes.append(blocks.applyInPandas(lambda block: block_root(levels, block), "tree string, size long, place long, digest string").checkpoint())
    return passes


def descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with ``path`` and ``subroot``, which their blocks' roots in ``above`` have already."""
    schema = StructType([*nodes.schema, above.schema["subroot"], above.schema["path"]])
    return by_block(nodes, above, levels).applyInPandas(lambda block, root: block_paths(levels, block, root), schema)


def by_block(nodes: DataFrame, above: DataFrame, levels: int) -> PandasCogroupedOps:
    """Each block of ``nodes`` together with its root, a row of ``above``."""
    return nodes.groupBy("tree", block_of("place", levels)).cogroup(above.groupBy("tree", block_of("place", 0)))


def manifest(
    docs: DataFrame, columns: list[str], changed: dict[str, Column] | None = None,
    id_column: str = "doc_id", group_column: str = "lang", levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """(id, leaf, subroot, root, proof, folded_root) for every row of ``docs``.

    ``leaf`` is the digest of the row's ``columns``. Leaves stand in the order of their ids, NULL
    first; rows that repeat an id, by their digest. ``subroot`` is the root of all rows with the
    same ``group_column`` (NULL is a group too), and ``root`` that of all groups in their order.
    ``proof`` has the digests that lead from the leaf to the root: its siblings, level by level.
    ``folded_root`` is the root that the proof gives for the row with the columns in ``changed``
    replaced; it equals ``root`` if the row is still the same. ``levels`` sets the size of a block.
    Other columns are ignored; an empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    digests = (row_digest((values or {}).get(name, F.col(name)) for name in columns) for values in (None, changed))
    rows = docs.select(
        F.col(group_column).cast("string").alias("tree"), F.col(id_column).alias("id"), *(x.alias(name) for x, name in zip(digests, ("digest", "replacement")))
    )
    leaves = grown(numbered(rows, [F.col("id").asc_nulls_first(), F.col("digest")]).withColumn("id", F.col("id").cast("string")), levels)
    subroots = leaves[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = grown(numbered(subroots, [F.col("group").asc_nulls_first()]), levels)

    above = groups[-1].select("tree", "place", F.lit("").alias("subroot"), F.expr("CAST(array() AS array<struct<left: binary, right: binary>>)").alias("path"))
    for nodes in reversed(groups[:-1]):
        above = descend(nodes, above, levels)
    above = above.select(F.col("group").alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "path")
    for nodes in reversed(leaves[1:-1]):
        above = descend(nodes, above, levels)
    proofs = by_block(leaves[0], above, levels).applyInPandas(
        lambda block, root: block_proofs(levels, block, root), "id string, leaf string, subroot string, root string, proof string, folded_root string"
    )
    return proofs.withColumn("id", F.col("id").cast(docs.schema[id_column].dataType))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Documents checked against their manifest after every third one, by a hash of doc_id, had A-Z lower-cased.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = {"text": F.when(chosen, lower).otherwise(F.col("text"))}
    return manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], changed).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest and check of the whole ``documents`` table."""
    return verified_documents(read_table(spark, source_dir, "documents"))
