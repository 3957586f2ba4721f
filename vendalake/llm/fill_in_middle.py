"""Fill-in-the-middle examples: a document cut in three at line ends, the middle put last.

To find the cuts, a text is taken as chunks that its content defines: a rolling hash ends a
chunk where it says so, which makes passages shared by many documents the same chunks. What
counts in a chunk (lines, characters, marks) is worked out once and remembered with the chunk
itself. Adding up these counts tells how many lines a text has and which chunk holds a cut;
only that chunk is read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.sources.tables import read_table

#: What stands before the prefix, the suffix and the middle of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
#: A chunk ends where the hash of the last 16 bytes has these bits unset: every 512 bytes on average.
CHUNK_END = np.uint32(0x1FF << 16)
LONGEST_CHUNK = 1 << 14
#: Bytes hashed at once, which bounds the memory for a very long text.
BYTES_AT_ONCE = 1 << 20
BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Bytes that go on with a character in UTF-8.
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))


def chunk_ends(text: bytes) -> Iterator[int]:
    """Where the chunks of a text end, in order."""
    end = 0
    for first in range(0, len(text), BYTES_AT_ONCE):
        before = min(first, 15)
        rolled = BYTE_HASHES[np.frombuffer(text, np.uint8, min(BYTES_AT_ONCE, len(text) - first) + before, first - before)]
        for bytes_seen in (1, 2, 4, 8):  # each step hashes twice as many bytes
            rolled[bytes_seen:] += rolled[:-bytes_seen] << np.uint32(bytes_seen)
        for found in (np.flatnonzero(rolled[before:] & CHUNK_END == 0) + first + 1).tolist():
            yield from range(end + LONGEST_CHUNK, found, LONGEST_CHUNK)
            yield (end := found)
    yield from range(end + LONGEST_CHUNK, len(text), LONGEST_CHUNK)
    if end < len(text):
        yield len(text)


def characters(part: bytes) -> int:
    """The characters that begin in ``part``."""
    return len(part.translate(None, INSIDE_CHARACTER))


@lru_cache(maxsize=1 << 14)
def chunk_counts(chunk: bytes) -> tuple[int, int, bool]:
    """Line ends, characters, and whether there is a mark. The cache compares the chunk's whole content."""
    return chunk.count(b"\n"), characters(chunk), any(mark in chunk for mark in MARKS)


class ChunkedText:
    """A text with the counts of its chunks added up."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.ends = [0, *chunk_ends(text)]
        self.lines, self.chars, self.marked = [0], [0], False
        for start, end in pairwise(self.ends):
            lines, chars, marked = chunk_counts(text[start:end])
            self.lines.append(self.lines[-1] + lines)
            self.chars.append(self.chars[-1] + chars)
            # A mark can also lie across the chunk's start.
            self.marked |= marked or any(mark in text[max(0, start - 2) : start + 2] for mark in MARKS)
        self.n = self.lines[-1] + (text[-1:] not in (b"", b"\n"))

    def cut_after(self, lines: int) -> tuple[int, int]:
        """(bytes, characters) before the end of the first ``lines`` lines."""
        if lines > self.lines[-1]:
            return self.ends[-1], self.chars[-1]
        chunk = int(np.searchsorted(self.lines, lines)) - 1
        if chunk < 0:
            return 0, 0
        start = end = self.ends[chunk]
        for _ in range(lines - self.lines[chunk]):
            end = self.text.index(b"\n", end) + 1
        return end, self.chars[chunk] + characters(self.text[start:end])


def example(text: str, draws: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(n, form, prefix_chars, middle_chars, output) of one text; ``draws`` is a hash in hexadecimal."""
    whole = ChunkedText(text.encode())
    low, high, transform, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whole.marked or transform % 100 >= rate:
        return whole.n, "plain", None, None, text
    (a, prefix_chars), (b, chars) = map(whole.cut_after, sorted((low % (whole.n + 1), high % (whole.n + 1))))
    prefix, middle, suffix = whole.text[:a].decode(), whole.text[a:b].decode(), whole.text[b:].decode()
    if order % 100 < suffix_first:
        form, output = "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    else:
        form, output = "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]
    return whole.n, form, prefix_chars, chars - prefix_chars, "".join(output)


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``n`` counts the text's lines. A hash of ``seed`` and the doc_id draws the two cuts, whether the
    text is transformed (``rate`` percent are), and its form: ``suffix_first`` percent have the
    suffix before the prefix (``spm``), others after it (``psm``); in both the middle comes last.
    Empty and NULL texts and those that hold a mark already stay as they are (``plain``), with no
    lengths. Rows with equal doc_id, or none, share their draws. Other columns are ignored,
    whatever their names; an empty table gives an empty result.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def examples(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        found = [example(text or "", draw, rate, suffix_first) for text, draw in zip(texts, draws)]
        columns = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return pd.DataFrame(found, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return docs.select(F.col(id_column).alias("doc_id"), examples(F.col(text_column), draws).alias("example")).select("doc_id", "example.*")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    behind_first = F.substr(output, F.lit(len(PREFIX) + 1))
    in_turn = F.split(behind_first, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(in_turn[0], in_turn[2], in_turn[1]))
        .otherwise(F.concat(in_turn[1], in_turn[2], in_turn[0]))
    )


def example_digests(docs: DataFrame) -> DataFrame:
    """The examples of ``fill_in_middle``, with digests of their text and of what it restores to."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text of the ``documents`` table as a fill-in-the-middle example."""
    return example_digests(read_table(spark, source_dir, "documents"))
