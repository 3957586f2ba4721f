"""Native SimHash fingerprints: edits, the order of documents, and the block-table search."""

import hashlib
import random
import re

import pytest
import xxhash

from vendalake.llm.fingerprints import close_fingerprints, fingerprint_report


def edited(texts):
    """{doc_id: text with its last third replaced by the start of the next}, by descending id."""
    ids = sorted(texts, reverse=True)
    found = {}
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text = texts[doc_id] or ""
        third = len(text) // 3
        found[doc_id] = text[: len(text) - third] + (texts[after] or "")[:third]
    return found


def test_report_on_made_up_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghié🙂") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    texts = {i * 13 % 997: " ".join(rng.choices(words, k=200)) for i in range(80)}
    texts |= {1001: None, 1002: "", 1003: "one", 1004: " \n ", 1005: "long " * 20000, 1006: texts[0]}
    rows = [(i, t, 0) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id here", 0)], "doc_id long, text string, size int").repartition(7)
    got = {r.doc_id: r for r in fingerprint_report(docs).collect()}
    want = edited(texts)
    assert set(got) == {*texts, None} and got[None].near_edited is None and got[None].fingerprint
    for i, text in texts.items():
        assert got[i].n_chars == len(text or "")
        assert got[i].edited_sha256 == hashlib.sha256(want[i].encode()).hexdigest()
        assert len(got[i].fingerprint) == len(got[i].edited_fingerprint) == 16
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[1006].fingerprint == got[0].fingerprint and got[1001].fingerprint == got[1002].fingerprint
    usual = [got[i] for i in texts if i < 1000]
    assert sum(r.near_edited > r.near_next for r in usual) >= 0.95 * len(usual)
    ids = sorted(texts, reverse=True)
    apart = bin(int(got[ids[0]].fingerprint, 16) ^ int(got[ids[-1]].fingerprint, 16)).count("1")
    assert got[ids[-1]].near_next == 1 - apart / 64
    assert fingerprint_report(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    """Votes of all neighbouring words, counted one by one."""
    words = re.split(r"[ \t\n\x0b\f\r]+", text.lower())
    votes = [0] * 64
    for a, b in zip(words, [*words[1:], None]):
        seed = 42
        for word in (a, b):
            seed = seed if word is None else xxhash.xxh64_intdigest(word.encode(), seed)
        for bit in range(64):
            votes[bit] += (len(a) + len(b or "")) * (1 if seed >> bit & 1 else -1)
    return f"{sum(1 << bit for bit in range(64) if votes[bit] > 0):016x}"


def test_fingerprints_equal_a_plain_count_of_votes(spark):
    texts = ["One two  three\nTWO three", "é 🙂 word", "", "x", " lead and trail ", "a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprint_report(docs).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    assert {i: r.edited_fingerprint for i, r in got.items()} == {i: plain_fingerprint(text) for i, text in edited(dict(enumerate(texts))).items()}
    for row in got.values():
        others = {int(r.fingerprint, 16) for r in got.values()} - {int(row.fingerprint, 16)}
        assert row.close_fingerprints == sum((int(row.fingerprint, 16) ^ other).bit_count() <= 3 for other in others)


def test_different_texts_are_never_one_row(spark):
    rows = [(None, "aaaa bbbb"), (None, "cccc dddd"), (5, "same start, end A"), (5, "same start, end B"), (5, "same start, end B"), (3, "next one here")]
    got = fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "5", "5", "None", "None"]
    assert len({r.fingerprint for r in got}) == 5
    assert len({r.near_next for r in got if r.doc_id == 5}) == 2


@pytest.mark.parametrize("radius", [0, 3])
def test_search_finds_every_close_fingerprint(spark, radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = [b ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(8)]
    signed = [p - (p >> 63 << 64) for p in prints]
    rows = spark.createDataFrame([*enumerate(signed), (999, None)], "doc_id long, fingerprint long")
    got = close_fingerprints(rows.where("doc_id % 20 = 0"), rows, radius).collect()
    want = {
        (q, i, (prints[q] ^ p).bit_count())
        for q in range(0, len(prints), 20) for i, p in enumerate(prints) if (prints[q] ^ p).bit_count() <= radius
    }
    assert sorted(map(tuple, got)) == sorted(want)
