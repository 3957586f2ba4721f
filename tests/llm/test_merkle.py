"""The manifest against a tree built level by level from all leaves."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from vendalake.llm.merkle import manifest, verified_documents

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def leaf(row):
    return digest("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row)


def plain_tree(nodes):
    """The root, and each node's siblings level by level."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for first in range(0, len(nodes), 8):
            run = nodes[first : first + 8]
            for i in range(len(run)):
                for member in under[first + i]:
                    proofs[member] += "".join(run[:i] + run[i + 1 :])
            parents.append(digest(run))
            above.append(sum(under[first : first + 8], []))
        nodes, under = parents, above
    return nodes[0], proofs


def plain_manifest(rows):
    """{row: (leaf, subroot, root, proof)}"""
    order = lambda row: ((row[2] is not None, (row[2] or "").encode()), (row[0] is not None, row[0] or 0), leaf(row))
    groups = [list(group) for _, group in groupby(sorted(rows, key=order), key=lambda row: row[2])]
    trees = [plain_tree([leaf(row) for row in group]) for group in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return {
        row: (leaf(row), subroot, root, own + higher)
        for group, (subroot, proofs), higher in zip(groups, trees, above) for row, own in zip(group, proofs)
    }


def rows_of(langs):
    draw = random.Random(2)
    ids = iter(draw.sample(range(10_000), 10_000))
    return [(next(ids), "web", lang, 3, draw.choice(["Ab", "é", "", None, "XYZ"])) for lang, count in langs.items() for _ in range(count)]


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_the_plain_tree(spark, levels):
    rows = rows_of({"en": 150, None: 9, "é": 8, "de": 65, "fr": 1} | {f"x{i}": 1 for i in range(8)})
    want = plain_manifest(rows)
    found = manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, levels=levels).collect()
    by_id = {row[0]: row for row in rows}
    assert len(found) == len(rows)
    for row in found:
        assert (row.leaf, row.subroot, row.root, row.proof) == want[by_id[row.id]]
        assert row.folded_root == row.root


def test_a_changed_row_gives_the_root_of_the_changed_table(spark):
    rows = rows_of({"en": 20, "de": 3})
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {row.id: row for row in manifest(docs, COLUMNS, {"text": F.lit("new")}, levels=1).collect()}
    for i in (0, 7, 19, 22):
        changed = rows[:i] + [(*rows[i][:4], "new")] + rows[i + 1 :]
        assert found[rows[i][0]].folded_root == next(iter(plain_manifest(changed).values()))[2]


def test_one_row_and_none(spark):
    rows = [(5, None, "en", None, "Text")]
    found = verified_documents(spark.createDataFrame(rows, SCHEMA)).first()
    assert found.leaf == found.subroot == found.root == leaf(rows[0])
    assert found.proof_sha256 == digest([])
    assert verified_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (None, "a", "en", 1, "z"), (None, None, None, None, None)]
    found = manifest(spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("other")), COLUMNS).collect()
    want = plain_manifest(rows)
    assert sorted(row.leaf for row in found) == sorted(map(leaf, rows))
    assert {(row.root, row.subroot) for row in found} == {(root, subroot) for _, subroot, root, _ in want.values()}


def test_only_rows_that_changed_fail(spark):
    rows = [(i, "web", "en", 1, text) for i, text in enumerate(["Upper", "lower", None] * 30)]
    found = verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    chosen = {row.doc_id for row in spark.range(90).where("crc32(CAST(id AS string)) % 3 = 0").withColumnRenamed("id", "doc_id").collect()}
    assert {row.doc_id for row in found if not row.verified} == {i for i in chosen if i % 3 == 0}
