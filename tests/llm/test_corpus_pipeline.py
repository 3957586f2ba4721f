"""The corpus pipeline, stage by stage, on a given table with rows made up for the test added."""

import os

from corpus_pipeline import STAGES, run

LETTERS = "съешь же ещё этих мягких французских булок да выпей чаю"


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = [(10**6, None, None, None, None), (10**6 + 1, LETTERS, None, "made up", 55), (None, docs.first().text + " and more", None, None, 0)]
    rows = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("row", docs.doc_id)
    counts, columns = [rows.count()], rows.columns
    for name, stage in STAGES[:-1]:
        rows = stage(spark, rows, small_dir).cache()
        assert rows.columns == columns, name
        counts.append(rows.count())
    assert counts[0] - 12 <= counts[1] <= counts[0] - 2 and counts[1] == counts[2] > counts[3] > 0
    assert rows.where("doc_id >= 1000000").count() == 0 and rows.where("doc_id IS NULL").count() == 1
    assert rows.where("n_chars <> length(text)").count() == 0
    pieces = STAGES[-1][1](spark, rows, small_dir)
    assert pieces.where("start = 0").count() == counts[3]


def test_every_stage_takes_an_empty_table(spark, small_dir):
    empty = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    assert all(stage(spark, empty, small_dir).count() == 0 for _, stage in STAGES)


def test_run(spark, small_dir):
    packed = run(spark, small_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` <> 2048").count() <= 1


def test_near_duplicates_go_by_row_and_not_by_id(spark):
    """Rows made up for the test: copies under one id, under none, and different texts that share an id."""
    a, b, c = (" ".join(f"{letter}{i * i % 97}" for i in range(300)) for letter in "abc")
    rows = [(1, a), (1, a), (1, b), (2, b + "!"), (None, b), (None, c), (None, c), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'x' AS row", "1 AS key").repartition(3)
    kept = dict(STAGES)["near_dedup"](spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(row.doc_id), row.text) for row in kept.collect()) == sorted([("1", a), ("1", b), ("None", c), ("7", None)], key=str)
