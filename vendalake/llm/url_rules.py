"""Allow and block rules over URLs, all matched at once by a bit-parallel automaton.

A rule is a host and the start of a path. It becomes a glob over the canonical URL, which is a
dot, the host, a byte found in no text, and the path: ``example.com`` and ``/en/`` give
``*.example.com|/en/*`` over ``.www.example.com|/en/page``. The globs' characters lie side by side in the bits of a few
machine words. For each character of the URL, one shift and one mask move every glob forward
(Shift-And), and a bit before a ``*`` stays set once it is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.sources.tables import read_table

#: Stands between host and path, so that no wildcard of a host reaches into the path.
BOUNDARY = b"\xff"
#: URLs of similar length that are scanned side by side.
URLS_AT_ONCE = 4096


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


class GlobAutomaton:
    """Matches byte strings against globs in which ``*`` stands for any bytes, also none."""

    def __init__(self, globs: Sequence[bytes]) -> None:
        starts, loops, accepts = [], [], []
        letters: list[int] = []
        for glob in globs:
            # State 0 of a glob is reached before the first byte; state i after its i-th letter.
            starts.append(len(letters))
            letters.append(-1)
            for byte in glob:
                if byte == ord("*"):
                    loops.append(len(letters) - 1)
                else:
                    letters.append(byte)
            accepts.append(len(letters) - 1)
        self.words = -(-len(letters) // 64) or 1
        self.accepts = np.array(accepts, np.int64)
        self.start, self.loop = self._mask(starts), self._mask(loops)
        self.letter = np.stack([self._mask([i for i, x in enumerate(letters) if x == byte]) for byte in range(256)])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """(text, glob) booleans. Texts are sorted by length, so that each step scans those left."""
        found = np.zeros((len(texts), len(self.accepts)), bool)
        order = np.argsort([-len(x) for x in texts], kind="stable")
        for first in range(0, len(order), URLS_AT_ONCE):
            rows = order[first : first + URLS_AT_ONCE]
            sizes = np.array([len(texts[i]) for i in rows])
            state = np.tile(self.start, (len(rows), 1))
            for at in range(sizes[0]):
                left = int(np.searchsorted(-sizes, -at))  # texts longer than ``at``
                step = state[:left]
                carry = np.zeros_like(step)
                carry[:, 1:] = step[:, :-1] >> np.uint64(63)
                letters = np.fromiter((texts[i][at] for i in rows[:left]), np.int64, left)
                state[:left] = ((step << np.uint64(1)) | carry) & self.letter[letters] | step & self.loop
            found[rows] = state[:, self.accepts // 64] >> (self.accepts % 64).astype(np.uint64) & np.uint64(1)
        return found


def longest_match(rules: Sequence[Rule]):
    """A function of columns (host, path) that gives the name of the longest rule that fits, else NULL."""
    by_length = sorted(rules, key=lambda rule: -len(rule.name))
    names = np.array([*(rule.name for rule in by_length), None], object)

    @F.pandas_udf("string")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        automaton = GlobAutomaton([b"*." + rule.host.encode() + BOUNDARY + rule.path.encode() + b"*" for rule in by_length])
        texts = [b"." + host.encode() + BOUNDARY + path.encode() for host, path in zip(hosts, paths)]
        fits = np.column_stack([automaton.matches(texts), np.ones(len(texts), bool)])
        return pd.Series(names[fits.argmax(axis=1)], dtype=object)

    return match


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    A rule fits its host and all subdomains where the path starts with the rule's; the
    longest that fits decides, else ``default``. NULL URLs and those without ``://`` have an
    empty host and path and get the default. Repeated rows are judged each; other columns are ignored, whatever their
    names; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in (rule.name, rule.verdict))) if rules else None
    judged = parts.withColumn("rule", longest_match(rules)("host", "path"))
    found = F.try_element_at(verdicts, F.col("rule")) if rules else F.lit(None)
    return judged.withColumn("verdict", F.coalesce(found, F.lit(default)))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every URL of the ``pages`` table by the standard rules."""
    return judge_urls(read_table(spark, source_dir, "pages"))
