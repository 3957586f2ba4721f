"""Fill-in-the-middle examples against a plain rule over all lines."""

import hashlib
import random
import re

from vendalake.llm import fill_in_middle as fim


def plain_example(doc_id, text, rate=100, suffix_first=50):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    draws = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    draw = random.Random(3)
    words = ["é", "中文", "𝒳", "word", "<", "<P", ">", "S>", "\n", "\n", "\r", " ", " "]
    many = ["".join(draw.choices(words, k=draw.choice([3, 50, 3000]))) for _ in range(150)]
    passage = "".join(draw.choices(["same ", "lines\n", "again "], k=4000))
    return [None, "", "\n", "no end", "a<P>b", "<M>", "x" * 100_000 + "\n" + "<", "y" * 40_000 + "<S>", *many, passage, "first\n" + passage, passage + "last"]


def test_equals_the_plain_rule(spark):
    given = dict(enumerate(texts()))
    docs = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    for rate, suffix_first in ((100, 50), (60, 20)):
        examples = fim.fill_in_middle(docs, rate=rate, suffix_first=suffix_first)
        rows = examples.withColumn("restored", fim.restored(examples["output"], examples["form"])).collect()
        assert len(rows) == len(given)
        for row in rows:
            text = given[row.doc_id] or ""
            assert tuple(row)[1:-1] == plain_example(row.doc_id, text, rate, suffix_first)
            assert row.restored == text


def test_chunks_follow_the_content(monkeypatch):
    monkeypatch.setattr(fim, "BYTES_AT_ONCE", 1000)
    passage = "".join(random.Random(1).choices("abcdefgh \n", k=30_000)).encode()
    ends = list(fim.chunk_ends(passage))
    moved = [end - 7 for end in fim.chunk_ends(b"1234567" + passage)]
    assert ends[-1] == len(passage) and len(ends) > 20
    assert len(set(ends) & set(moved)) >= len(ends) - 2
    monkeypatch.setattr(fim, "BYTES_AT_ONCE", 1 << 20)
    assert list(fim.chunk_ends(passage)) == ends
    assert list(fim.chunk_ends(b"")) == []
    long_run = list(fim.chunk_ends(b"z" * 100_000))
    assert long_run[-1] == 100_000 and max(b - a for a, b in zip([0, *long_run], long_run)) <= fim.LONGEST_CHUNK


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb", "x"), (1, "a\nb", "y"), (1, "a\nb", "y")], "doc_id long, text string, output string")
    rows = fim.example_digests(docs).collect()
    assert [row.n for row in rows] == [2, 2, 2] and rows[1] == rows[2]
    assert fim.example_digests(docs.limit(0)).collect() == []
