"""SimHash near duplicates against brute force on texts made up for the tests."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
import xxhash

from vendalake.llm.blocks import block_masks
from vendalake.llm.graph import smallest_labels
from vendalake.operators import graph
from vendalake.operators.graph import connected_components
from vendalake.llm.near_dedup import close_pairs, near_duplicates, text_fingerprint


def reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "A b c d a b c", "É e f \x0b g \x1c h i", "x y " * 300])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert text_fingerprint(None if text is None else text.encode(), 3) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_exactly_the_close_pairs(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = [b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) % (1 << 64) for b in base for _ in range(9)]
    want = {(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= radius}
    assert set(zip(*map(np.ndarray.tolist, close_pairs(np.array(prints, np.uint64), radius)))) == want


def test_two_changed_bits_leave_a_table_in_common():
    masks = [m % (1 << 64) for m in block_masks(2)]
    assert all(any(not (1 << a | 1 << b) & m for m in masks) for a, b in combinations(range(64), 2))


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5001), (5001, 5002), (5002, 5000), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == reachable(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert smallest_labels(5, np.array([4, 2]), np.array([2, 1])).tolist() == [0, 1, 1, 3, 1]


@pytest.mark.parametrize("last", [0, 40])
def test_components_merged_across_tasks(spark, last):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(-3, -7)]
    with patch.object(graph, "LAST_LINKS", last):
        got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == reachable({n for link in links for n in link}, links)


def test_long_chains_take_no_more_jobs_than_a_single_link(spark):
    """The driver keeps a record of every job, so jobs by the hundred fill its memory."""
    jobs = []
    for length in (1, 2000):
        spark.sparkContext.setJobGroup(f"chain of {length}", "")
        assert connected_components(spark.range(length).selectExpr("id AS a", "id + 1 AS b")).where("component = 0").count() == length + 1
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {length}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        long = [rng.choice(words) for _ in range(300)]
        texts.append(" ".join(long))
        for _ in range(rng.randrange(6)):
            edited = long[:]
            edited[rng.randrange(300)] = "edit"
            texts.append(" ".join(edited))
    texts += [None, "", "  ", texts[0], texts[0].upper(), "one two", "ONE  two"]
    rows = [(100 + i * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    component = reachable(prints, links)
    assert len(set(component.values())) < len(texts) - 30
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", component[i]) for i in [*prints, rows[0][0]])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_have_no_component(spark):
    docs = spark.createDataFrame([(None, "only here"), (None, "shared"), (4, "shared")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 4), (4, 4)]
