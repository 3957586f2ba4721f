"""Byte-level BPE: texts to token ids and back, by queries over tables of tokens.

Each task keeps the merge table in an in-process DuckDB. New words become rows of token and
position; a recursive query joins neighbouring tokens to the merge table and contracts each
word's leftmost pair of the lowest rank until none is left. Decoding joins ids to their
bytes and strings these together in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.llm.frames import give_back_memory, slices
from vendalake.llm.word_tokens import WordCache
from vendalake.sources.tables import read_table

#: Texts are cut into these pieces first, and no token crosses a cut.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A piece always starts at a space before a character that is none, so texts can be cut there.
WORD_START = re.compile(r" (?=\S)")
LONE_SPACE = re.compile(r" (?:\s|$)")
#: The query takes a step for each merge in a piece; longer pieces, in bytes, are merged with a heap.
LONG_PIECE = 256
#: Texts encoded and decoded at once, and characters whose new words are.
TEXTS_AT_ONCE = 1000
CHARS_AT_ONCE = 3_000_000
#: Words kept at hand; at most three times as many are, in some 120 MB.
KEPT_WORDS = 200_000
#: Pieces that one query merges, and ids that one decodes; both bound the query's memory.
PIECES_AT_ONCE = 80_000
IDS_AT_ONCE = 1 << 18

ENCODE_SQL = """
WITH RECURSIVE state(step, word, pos, token) AS (
    SELECT 0, word, pos, token FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT s.*, m.merged::BIGINT * 65536 + s.pos AS merge
            FROM (
                SELECT *, lead(token) OVER along AS next, lag(pos) OVER along AS before
                FROM state WINDOW along AS (PARTITION BY word ORDER BY pos)
            ) s LEFT JOIN merges m ON m.a = s.token AND m.b = s.next
        ),
        best AS (SELECT word, min(merge) AS merge FROM pairs WHERE merge IS NOT NULL GROUP BY word)
        SELECT p.step + 1, p.word, p.pos, CASE WHEN p.merge = b.merge THEN b.merge // 65536 ELSE p.token END
        FROM pairs p JOIN best b USING (word)
        WHERE p.before IS DISTINCT FROM b.merge % 65536
    )
)
SELECT word, list(token::UINTEGER ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT text, array_to_string(list(bytes ORDER BY pos), '') AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def words_of(text: str) -> list[str]:
    """The text cut before each word; put together, the parts are the text."""
    if LONE_SPACE.search(text):
        cuts = [0, *(match.start() for match in WORD_START.finditer(text)), len(text)]
        return [text[low:high] for low, high in zip(cuts, cuts[1:])]
    first, *others = text.split(" ")
    return [first, *(" " + word for word in others)]


class ByteBpe(WordCache):
    """A tiktoken rank file: every token's bytes, in base 64, and its rank, which is its id."""

    def __init__(self, path: str) -> None:
        super().__init__(words_of, self._encode_words, KEPT_WORDS, CHARS_AT_ONCE)
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        splits = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.letters = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.tables = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": ""})
        merges = pa.table(dict(zip(("a", "b", "merged"), np.array(splits, np.int32).T)))
        # Bytes as the letters of the same number.
        vocabulary = pa.table({"id": np.array([*self.ranks.values()], np.int32), "bytes": [token.decode("latin-1") for token in self.ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.tables.register("given", table)
            self.tables.execute(f"CREATE TABLE {name} AS FROM given")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        # Most words are letters only, after one space at most, and so are one piece.
        composed = {word: PIECES.findall(word) for word in words if not word.removeprefix(" ").isalpha()}
        distinct = set(words).difference(composed).union(*composed.values())
        ids = {piece: self.recent[piece] for piece in distinct & self.recent.keys()}
        raw = {piece: piece.encode() for piece in distinct - ids.keys()}
        ids |= {piece: self._merge_long(letters) for piece, letters in raw.items() if len(letters) > LONG_PIECE}
        short = [piece for piece, letters in raw.items() if len(letters) <= LONG_PIECE]
        for first in range(0, len(short), PIECES_AT_ONCE):
            some = short[first : first + PIECES_AT_ONCE]
            ids.update(zip(some, self._merge([raw[piece] for piece in some])))
        # Pieces are kept too: they are words elsewhere, or parts of other words.
        return ids | {word: b"".join(map(ids.__getitem__, pieces)) for word, pieces in composed.items()}

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        starts = np.cumsum(sizes) - sizes
        self.tables.register("letters", pa.table({
            "word": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
            "pos": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
            "token": self.letters[np.frombuffer(b"".join(pieces), np.uint8)],
        }))
        ids = self.tables.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
        flat = ids.flatten().to_numpy().astype("<u4").tobytes()
        cuts = np.cumsum([0, *(4 * ids.value_lengths().to_numpy())]).tolist()
        return [flat[low:high] for low, high in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges with a heap of pairs, for a piece of any length."""
        ends = list(range(1, len(piece) + 1))  # of the token that starts at each place; 0 once it is merged away
        starts = list(range(-1, len(piece)))  # of the token before each place
        heap: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and ends[start] < len(piece):
                end = ends[ends[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            offer(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle and middle < end and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                offer(start)
                offer(starts[start])
        return np.array([self.ranks[piece[start:end]] for start, end in enumerate(ends) if end], "<u4").tobytes()

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids (little-endian unsigned 32-bit) stands for."""
        decoded: list[list[bytes]] = [[] for _ in encoded]
        texts = np.repeat(np.arange(len(encoded), dtype=np.int32), [len(ids) // 4 for ids in encoded])
        every = np.frombuffer(b"".join(encoded), "<i4")
        for start in range(0, len(every), IDS_AT_ONCE):  # a long text is decoded in several runs
            ids = every[start : start + IDS_AT_ONCE]
            self.tables.register("tokens", pa.table({"text": texts[start : start + IDS_AT_ONCE], "pos": np.arange(len(ids), dtype=np.int32), "id": ids}))
            for text, found in self.tables.sql(DECODE_SQL).fetchall():
                decoded[text].append(found.encode("latin-1"))
        return [b"".join(runs) for runs in decoded]


@lru_cache(maxsize=1)
def loaded(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode(text: Column, path: str) -> Column:
    """A text column's token ids as binary: little-endian unsigned 32-bit integers. NULL counts as empty."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(loaded(path).encode(texts.tolist()), dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The bytes that a column of ids, as ``encode`` gives them, stands for. NULL counts as empty."""

    @F.pandas_udf("binary")
    def texts(encoded: pd.Series) -> pd.Series:
        return pd.Series(loaded(path).decode(encoded.tolist()), dtype=object)

    return texts(F.coalesce(ids, F.lit(b"")))


def there_and_back(path: str, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts (doc_id, text) encoded and decoded again by one worker, with digests of both."""
    bpe = loaded(path)
    for rows in slices(frames, TEXTS_AT_ONCE):
        ids = bpe.encode(rows["text"].tolist())
        yield pd.DataFrame({
            "doc_id": rows["doc_id"].array, "n_tokens": [len(x) // 4 for x in ids],
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in bpe.decode(ids)],
        })
    bpe.forget()
    give_back_memory()


def round_trip(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded, and its ids decoded again.

    NULL texts count as empty. Repeated rows are encoded each. Other columns are ignored, whatever
    their names; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("string").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = texts.mapInPandas(partial(there_and_back, path), "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default environment variable TOKENIZER_DIR names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_table(spark, source_dir, "documents"), path)
