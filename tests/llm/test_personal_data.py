"""Personal data found from anchors, against plain patterns; every address and number here is made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from vendalake.llm.personal_data import find_personal_data, mask_spans, passes_luhn, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digits(text):
    return re.sub("[^0-9]", "", text)


HOLDS = {
    "email": lambda text: True,
    "ip": lambda text: all(int(part) <= 255 for part in text.split(".")),
    "card": lambda text: 12 <= len(digits(text)) <= 19 and passes_luhn(digits(text)),
    "phone": lambda text: 9 <= len(digits(text)) <= 15,
}


def by_patterns(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if HOLDS[kind](m.group())]
    return [span for _, _, span in sorted(found)]


def random_texts(count):
    draw = random.Random(5)
    parts = ["@", ".", ".", "-", " ", "+", "(", ")", "1", "22", "255", "256", "007", "4111", "1111", "a", "b.c", "mail", "é", "中", "𝒳", "²", "://", "%", "_"]
    return ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(count)]


def test_equals_the_patterns(spark):
    texts = random_texts(3000) + [
        None, "", "@", "a@b", "a@b.c@d.e", "x..y@-.-", "1.2.3.4.5.6.7.8.9", "1.2.3.256.5.6.7.8", "4111 1111-1111 1111 2", "4111111111111111",
        "+1 (555) 010-0199, +49 30 901820", "+1..", "é𝒳 ana@example.com.", "9" * 4000 + ".1.1.1", "4111 1111 1111 1111 " * 500,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data_report(docs).collect():
        want = by_patterns(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x.startswith(kind + ":") for x in want) for kind in PATTERNS]
        assert set(want) <= set(row.spans.split(","))


def found(spark, text):
    spans = spark.createDataFrame([(text,)], "text string").select(find_personal_data("text").alias("spans")).first().spans
    return [(span.kind, text[span.start : span.end]) for span in spans]


def test_what_cues_announce(spark):
    assert found(spark, "IBAN: DE89 3704 0044 0532 0130 00 AND more") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found(spark, "iban DE88 3704 0044 0532 0130 00") == []
    assert found(spark, "Account no. 1234 5678; discount 12345678, Konto 99") == [("account", "1234 5678")]
    assert ("login", "https://ana:pw1@example.com") in found(spark, "see https://ana:pw1@example.com/x, https://example.com/@ana")
    assert found(spark, "A clean text of 2024, at 3.14 and 10:30, about accounts. Https://example.com/a") == []


def test_masks_what_it_found(spark):
    rows = [("é ana@example.com, 10.0.0.1!",), ("https://ana:pw@example.com",), ("nothing",), ("",), (None,)]
    docs = spark.createDataFrame(rows, "text string")
    masked = docs.select(mask_spans("text", find_personal_data(F.col("text"))).alias("text")).collect()
    assert [row.text for row in masked] == ["é <email>, <ip>!", "<login>", "nothing", "", None]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a@b.c", "x"), (1, "a@b.c", "x"), (None, "a@b.c", None)], "doc_id long, text string, spans string")
    assert sorted(str(row.doc_id) for row in personal_data_report(docs).where("n_email = 1").collect()) == ["1", "1", "None"]
    assert personal_data_report(docs.limit(0)).collect() == []
