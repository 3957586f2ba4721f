"""Packing: ids equal the tokenizer's own, and the pieces give back every document."""

import os

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from vendalake.llm.packing import packed_pieces, sequences
from vendalake.llm.word_tokens import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN = tokenizers.Tokenizer.from_file(PATH)
PLAIN.encode_special_tokens = True
CACHED = WordTokenizer(PATH)
ODD = ["", " ", "It's DON'T we'LL 42nd", "a\x1cb \x1f c\x85d\xa0e f", "é ́x ΣΑΣ İi", "<|endoftext|>", "日本語 🙂🙂 \x00\x7f", "x" * 3000]


def plain_ids(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def ids_of(raw):
    return np.frombuffer(raw, "<u4").tolist()


@pytest.mark.parametrize("text", ODD)
def test_ids_of_odd_texts(text):
    assert ids_of(CACHED.encode([text])[0]) == plain_ids(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(alphabet="aB'stéÉßÿ×ªµ\u0301 1.,\n\t"), max_size=5))
def test_ids_equal_the_tokenizers(texts):
    assert [ids_of(x) for x in CACHED.encode(texts)] == [plain_ids(x) for x in texts]


def test_forgotten_words_are_looked_up_again():
    texts = ["one two three four", "five six", "one two seven", "eight é nine", "one é"] * 3
    assert [ids_of(x) for x in WordTokenizer(PATH, kept_words=3).encode(texts)] == [plain_ids(x) for x in texts]


def test_pieces_cover_every_document_once(spark):
    texts = [None, *ODD, "word " * 500, *(f"text number {i} " * (i % 7) for i in range(60))]
    rows = [(i if i else None, text, -1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, offset int").repartition(5)
    pieces = packed_pieces(docs, PATH, length=64).cache()
    got = pieces.collect()
    total = sum(len(plain_ids(t)) + 1 for _, t, _ in rows + rows[3:4])
    spans = sorted((p.sequence_id * 64 + p.offset, p.length) for p in got)
    assert [s for s, _ in spans] == np.cumsum([0] + [n for _, n in spans]).tolist()[:-1]
    assert sum(n for _, n in spans) == total and all(p.offset + p.length <= 64 for p in got)
    for doc_id, text, _ in rows:
        want = plain_ids(text) + [1]
        own = sorted((p for p in got if p.doc_id == doc_id), key=lambda p: p.start)
        if doc_id != rows[3][0]:
            assert [i for p in own for i in ids_of(p.ids)] == want
        assert {p.doc_tokens for p in own} == {len(want)} and sum(p.length for p in own) % len(want) == 0
    whole = {r.sequence_id: ids_of(r.ids) for r in sequences(pieces).collect()}
    assert [len(whole[i]) for i in sorted(whole)] == [64] * (total // 64) + [total % 64] * (total % 64 > 0)
    assert all(whole[p.sequence_id][p.offset : p.offset + p.length] == ids_of(p.ids) for p in got)
    assert packed_pieces(docs.limit(0), PATH).count() == 0
