"""Language identification: accuracy on texts it has not seen, rejection, and odd rows."""

import os
import random
import zlib

import numpy as np

from vendalake.llm.language import CHARS_AT_ONCE, fit_languages, identify, ngram_counts, predict_languages

SYLLABLES = {"aa": "ka to mi ne ra su".split(), "bb": "sch ung ber ein lich keit".split(), "cc": "eau oir ment que ais é".split()}


def made_up_text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(words)).capitalize() + "."


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    labels = {i: rng.choice(list(SYLLABLES)) for i in range(400)}
    rows = [(i, made_up_text(rng, lang), lang, "x") for i, lang in labels.items()]
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "12 34 !?", "bb", "x"), (1003, made_up_text(rng, "cc", 9000), None, "x"), (None, rows[0][1], None, "x")]
    docs = spark.createDataFrame([*rows, *odd, rows[5]], "doc_id long, text string, lang string, score string").repartition(5)
    got = predict_languages(docs).collect()
    assert len(got) == len(rows) + len(odd) + 1
    by_id = {r.doc_id: r for r in got}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in by_id.items() if i is not None)
    assert sum(by_id[i].lang_pred == lang for i, lang in labels.items() if by_id[i].held_out) > 0.98 * sum(by_id[i].held_out for i in labels)
    assert {by_id[i].lang_pred for i in (1000, 1001, 1002)} == {"und"} and by_id[1000].score == 0 and by_id[1000].rejected
    assert by_id[1003].lang_pred == "cc" and by_id[None].lang_pred == labels[0]
    assert all(0 <= r.score <= 1 for r in got) and not any(by_id[i].rejected for i in labels)
    assert predict_languages(docs.limit(0)).count() == 0


def test_foreign_scripts_are_rejected_and_nothing_is_known_without_labels(spark):
    rng = random.Random(4)
    labelled = spark.createDataFrame([(made_up_text(rng, lang), lang) for lang in SYLLABLES for _ in range(30)], "text string, lang string")
    texts = spark.createDataFrame([("съешь же ещё этих мягких французских булок",), (made_up_text(rng, "bb"),)], "text string")
    found = texts.select(identify(texts.text, fit_languages(labelled)).alias("f")).select("f.*").collect()
    assert found[0].rejected and not found[1].rejected and found[1].lang == "bb"
    unknown = texts.select(identify(texts.text, fit_languages(labelled.where("lang = 'zz'"))).alias("f")).select("f.*").collect()
    assert {(r.lang, r.score, r.rejected) for r in unknown} == {("und", 0.0, True)}


def test_long_foreign_texts_are_rejected_and_labelled_ones_kept(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rng = random.Random(6)
    # Made up for the test: words of languages that no document has, in any order.
    foreign = [
        "tutti gli esseri umani nascono liberi ed eguali in dignità e diritti essi sono dotati di ragione e di coscienza",
        "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja omatunto",
        "все люди рождаются свободными и равными в своем достоинстве и правах они наделены разумом и совестью",
    ]
    texts = [" ".join(rng.choices(line.split(), k=words)) for line in foreign for words in (100, 3000, 10000)]
    syllables = ["при", "ста", "ов", "ение", "по", "раз", "ть", "ся", "го", "щ", "жи"]
    texts += [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(words)) for words in (3000, 10000)]
    model = fit_languages(docs)
    made_up = spark.createDataFrame([(text,) for text in texts], "text string")
    assert all(r.f.rejected for r in made_up.select(identify(made_up.text, model).alias("f")).collect())
    kept = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(identify(docs.text, model).alias("f"))
    assert kept.where("f.rejected").count() == 0


def test_real_documents_keep_their_language(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    held = predict_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.9 * len(held) > 0


def test_long_texts_are_counted_whole():
    text = "abc de " * (CHARS_AT_ONCE // 5)
    assert np.array_equal(ngram_counts(text) > 0, ngram_counts("abc de abc") > 0) and ngram_counts(text).sum() > len(text)


def test_copies_do_not_fill_the_sample(spark):
    texts = [f"{word} stands in text number {word * 3}" for word in ("ape", "bee", "cat", "dog", "eel", "fox", "gnu", "hen")]
    labelled = spark.createDataFrame([(text, "en") for text in texts for _ in range(50)], "text string, lang string")
    assert len(fit_languages(labelled, clusters=4, sample_size=6).centroids) == 4
