"""Personal data in texts, found from anchors.

An Aho-Corasick automaton finds the places that any personal data must have: at-signs, schemes,
a plus before a digit, dots between digits, four digits in a row, and words that announce an
account. From each anchor a small parser of that kind expands to both sides and checks what it
finds, so most of a text is read once, by the automaton.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from vendalake.sources.tables import read_table

#: The kinds of personal data, in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "login", "iban", "account"]
#: Words before an account number, in the languages of the texts.
ACCOUNT_WORDS = ["account", "acct", "konto", "compte", "cuenta", "conta"]
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

#: Digits look alike to the automaton, and so do upper and lower case.
FOLDED = bytes(ord("0") if chr(code).isdecimal() else code for code in bytes(range(256)).lower())
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
FOUR_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_AND_HOST = re.compile(r"""[^\s/?#@<>"']++@[A-Za-z0-9.:\[\]-]*[A-Za-z0-9\]]""")
IBAN = re.compile(r"[\s:.#=-]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
ACCOUNT = re.compile(r"(?i:\s{0,3}(?:number|numéro|número|nummer|no|nr|n°)\b\.?)?[\s:.#=-]{0,4}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])")

#: A parser takes the text, the anchor's bounds and the end of the last match of its kind.
#: It gives the match's bounds and whether it holds, or None.
Parser = Callable[[str, int, int, int], "tuple[int, int, bool] | None"]


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(digit), 10)) for digit in even)) % 10 == 0


def email(text: str, low: int, high: int, free: int) -> tuple[int, int, bool] | None:
    start = low
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, high)
    return (start, domain.end(), True) if domain and start < low else None


def ip(text: str, low: int, high: int, free: int) -> tuple[int, int, bool] | None:
    start = low
    while start > free and "0" <= text[start - 1] <= "9":
        start -= 1
    found = FOUR_NUMBERS.match(text, start)
    if not found:
        return None
    numbers = [number.lstrip("0") for number in found.group().split(".")]
    return start, found.end(), all(len(number) < 3 or number <= "255" and len(number) == 3 for number in numbers)


def card(text: str, low: int, high: int, free: int) -> tuple[int, int, bool]:
    # The anchors come in order, so the first one of a row of digits starts where the row does.
    end = DIGITS.match(text, low).end()
    digits = text[low:end].replace(" ", "").replace("-", "")
    return low, end, 12 <= len(digits) <= 19 and passes_luhn(digits)


def phone(text: str, low: int, high: int, free: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, low)
    return found and (low, found.end(), 9 <= sum("0" <= char <= "9" for char in found.group()) <= 15)


def login(text: str, low: int, high: int, free: int) -> tuple[int, int, bool] | None:
    """An address with a user's name, and maybe password, before its host."""
    start = low
    while start > free and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "+.-"):
        start -= 1
    found = USER_AND_HOST.match(text, high)
    return (start, found.end(), True) if found and start < low else None


def iban(text: str, low: int, high: int, free: int) -> tuple[int, int, bool] | None:
    """The longest account number behind the word that passes its check; what follows may look like a part of it."""
    found = IBAN.match(text, high)
    if found and not text[low - 1 : low].isalnum():
        for end in range(found.end(), found.start(1) + 14, -1):
            number = text[found.start(1) : end].replace(" ", "")
            if text[end - 1] != " " and not text[end : end + 1].isalnum() and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
                return found.start(1), end, True
    return None


def account(text: str, low: int, high: int, free: int) -> tuple[int, int, bool] | None:
    found = ACCOUNT.match(text, high)
    return (*found.span(1), True) if found and not text[low - 1 : low].isalnum() else None


PARSERS: dict[str, Parser] = {
    "email": email, "ip": ip, "card": card, "phone": phone, "login": login, "iban": iban, "account": account,
}


@cache
def anchors() -> ahocorasick.Automaton:
    """Anchors as they look when folded, each with its kind and length."""
    found = [("@", "email"), ("0.0", "ip"), ("+0", "phone"), ("://", "login"), ("iban", "iban")]
    found += [("0" + "0".join(between) + "0", "card") for between in product(["", " ", "-"], repeat=3)]
    found += [(word, "account") for word in ACCOUNT_WORDS]
    automaton = ahocorasick.Automaton()
    for anchor, kind in found:
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of each piece of personal data, in code points, by the end of its anchor."""
    # One byte for each code point; other letters than these are no part of what is looked for.
    codes = text.encode("latin-1", "replace")
    plain = codes.decode("latin-1")
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in anchors().iter(codes.translate(FOLDED).decode("latin-1")):
        low = last + 1 - size
        if low >= free[kind] and (found := PARSERS[kind](plain, low, last + 1, free[kind])):
            start, end, holds = found
            free[kind] = end
            if holds:
                yield start, end, kind


@F.pandas_udf(SPANS)
def find_personal_data(texts: pd.Series) -> pd.Series:
    """Spans (kind, start, end) of personal data in a text column, by start and then kind; none in a NULL text.

    Positions count code points; the end is the first one behind. Of one kind, spans never overlap.

    - ``email``, ``ip`` (version 4), ``card`` (12 to 19 digits with a valid check digit), ``phone`` (with country code)
    - ``login``: a web address that holds a user's name
    - ``iban``: a bank account with a valid check sum, behind that word
    - ``account``: 6 to 18 digits behind a word for account
    """
    found = (sorted(personal_spans(text or ""), key=lambda span: (span[0], KINDS.index(span[2]))) for text in texts)
    return pd.Series([[{"kind": kind, "start": start, "end": end} for start, end, kind in spans] for spans in found], dtype=object)


@F.pandas_udf(StringType())
def mask_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with each span replaced by its kind in angle brackets; of overlapping spans the first names all."""
    masked = []
    for text, found in zip(texts, spans):
        parts, end = [], 0
        for span in found if text is not None and found is not None else []:
            if span["start"] >= end:
                parts += [text[end : span["start"]], f"<{span['kind']}>"]
            end = max(end, span["end"])
        masked.append("".join([*parts, text[end:]]) if parts else text)
    return pd.Series(masked, dtype=object)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))


def personal_data_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every row of ``docs``.

    ``base_sha256`` is the digest of the spans of the four kinds that are counted, ``spans`` lists all.
    NULL and empty texts have none. Repeated rows are searched each. Other columns are ignored,
    whatever their names; an empty table gives an empty result.
    """
    base = KINDS[:4]
    of_kind = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return docs.select(F.col(id_column).alias("doc_id"), find_personal_data(F.col(text_column)).alias("spans")).select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return personal_data_report(read_table(spark, source_dir, "documents"))
