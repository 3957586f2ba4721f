"""Exact duplicates against brute force, and the coded hash lists as round trips."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from vendalake.llm import exact_dedup
from vendalake.llm.exact_dedup import HASH_BITS, exact_duplicates, golomb_decode, golomb_encode, owner_shares


@given(st.sets(st.integers(0, 2**HASH_BITS - 1) | st.integers(0, 50), min_size=1, max_size=60))
def test_coded_hashes_come_back(values):
    hashes = np.array(sorted(values), np.int64)
    assert golomb_decode(len(hashes), *golomb_encode(hashes)).tolist() == hashes.tolist()


def test_coding_saves_half_the_bytes():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**HASH_BITS, 20_000))
    _, quotients, remainders = golomb_encode(hashes)
    assert len(quotients) + len(remainders) < 4.2 * len(hashes)


def test_shares_cover_the_hash_space():
    hashes = np.array([0, 5, 2**43, 2**44 - 1])
    assert [x.tolist() for x in owner_shares(hashes, 3)] == [[0, 5], [2**43], [2**44 - 1]]


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(folded(text), []).append(doc_id)
    found = []
    for doc_id, text, *_ in rows:
        ids = groups[folded(text)]
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(folded(text).encode()).hexdigest()
        found.append((doc_id, keep, len(ids), keep is None or doc_id == keep, digest))
    return sorted(found, key=repr)


@pytest.mark.parametrize("different_hashes", [2**HASH_BITS, 16])
def test_groups_match_brute_force(spark, monkeypatch, different_hashes):
    """With 16 different hashes nearly every document is a suspect, and only the bytes tell them apart."""
    plain = exact_dedup.short_hash
    monkeypatch.setattr(exact_dedup, "short_hash", lambda sha256: plain(sha256) % different_hashes)
    texts = [None, "", " ", "Éa", "éa", "ÉA", "long " * 5000, "LONG " * 5000, *(f"Text {i % 23}" for i in range(60)), *["hot"] * 90]
    rows = [(i * 31 % 499, text, "x") for i, text in enumerate(texts)]
    rows += [rows[5], (None, "nobody's", "x"), (None, "hot", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string").repartition(6)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=repr) == expected(rows)
    assert exact_duplicates(docs.limit(0)).count() == 0
