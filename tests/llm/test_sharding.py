"""Shards: every row in one, within the limit, and split only where needed."""

from collections import defaultdict

from vendalake.llm.sharding import shard_documents, write_shards

LIMIT = 5000


def made_up_docs(spark):
    sizes = [(i, i * 37 % 400) for i in range(600)] + [(7, 300)] * 90 + [(None, 200)] * 60 + [(9001, 3 * LIMIT), (9002, None), (9003, 0)]
    rows = [(i, None if size is None else "é" * (size // 2), "x") for i, size in sizes]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, bytes string").repartition(5).cache()


def test_shards_fit_and_split_only_when_too_large(spark):
    rows, docs = made_up_docs(spark)
    got = shard_documents(docs, LIMIT).collect()
    assert sorted(str((r.doc_id, r.bytes)) for r in got) == sorted(str((i, len((t or "").encode()))) for i, t, _ in rows)
    sums, members = defaultdict(int), defaultdict(int)
    for r in got:
        sums[r.shard] += r.bytes
        members[r.shard] += 1
    assert all(r.shard_bytes == sums[r.shard] for r in got)
    assert all(size <= LIMIT or members[shard] == 1 for shard, size in sums.items())
    assert len(sums) > 20 and not any(a != b and b.startswith(a) for a in sums for b in sums)
    for shard in sums:
        parent = sum(size for other, size in sums.items() if other.startswith(shard[:-1]))
        assert parent > LIMIT


def test_one_shard_when_all_fits_and_none_without_rows(spark):
    _, docs = made_up_docs(spark)
    assert {r.shard for r in shard_documents(docs, 10**9).collect()} == {""}
    empty = shard_documents(docs.limit(0))
    assert empty.columns == ["doc_id", "bytes", "shard", "shard_bytes"] and empty.count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    rows, docs = made_up_docs(spark)
    write_shards(docs.selectExpr("*", "0 AS shard"), str(tmp_path / "shards"), LIMIT)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select("doc_id", "text", "bytes").collect())) == sorted(map(str, docs.collect()))
    sizes = back.selectExpr("shard", "octet_length(text) AS size").groupBy("shard").agg({"size": "sum", "*": "count"}).collect()
    assert len(sizes) > 20 and all((r["sum(size)"] or 0) <= LIMIT or r["count(1)"] == 1 for r in sizes)
