"""Lake writes on small built tables: refusal, append by name, refresh, backfill, resume,
change merge, partition layout and order inside files."""

import datetime as dt
import glob
import tempfile
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import SEED, bronze, extract_rows
from vendalake import schema
from vendalake.operators import cleaning
from vendalake.plans import loading, upkeep
from vendalake.session import job_folder, unique_table_name
from vendalake.sources import lake

ON = dt.date(2024, 6, 30)


# Lake rows, extracts and change events below are made up for the tests.
def _lake_row(i, day, amount="10.00", processed=dt.date(2024, 1, 1)):
    return (i, day, 101, 1001, 1, D("10.00"), D(amount), 1, "Sul", processed, day.year, day.month, day.day)


def _source(spark, extract, lake_rows=(), changes=()):
    """Write a small source folder with the tables the jobs read."""
    folder = tempfile.mkdtemp(prefix="vendalake-src-")
    spark.createDataFrame(extract_rows(extract), schema.EXTRACT_DDL).write.parquet(f"{folder}/legacy_sales.parquet")
    spark.createDataFrame(list(lake_rows), schema.LAKE_DDL).write.parquet(f"{folder}/lake_sales.parquet")
    spark.createDataFrame(list(changes), schema.CHANGES_DDL).write.parquet(f"{folder}/legacy_sale_changes.parquet")
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.select(*schema.LAKE_COLUMNS).collect())


def _table(spark, name):
    folder = job_folder(spark, name)
    table = f"{unique_table_name('sales_lake')}.{name}"
    lake.create_lake_table(spark, table, namespace_location=f"{folder}/ns")
    return table, folder


def test_refused_load_leaves_table_unchanged(spark):
    table, _ = _table(spark, "refused")
    before = [_lake_row(100, dt.date(2023, 1, 1))]
    lake.table_append(spark.createDataFrame(before, schema.LAKE_DDL), table, enforce=False)
    bad = SEED[:5] + [(99, "2023-02-30", 101, 1, 1, "1.00", "1.00", 1, "Sul")]
    with pytest.raises(lake.ContractViolation):
        loading.load_silver(spark, bronze(spark, bad), table, ON)
    assert _rows(lake.lake_scan(spark, table)) == sorted(before)


def test_append_matches_columns_by_name_and_reruns_double(spark):
    table, _ = _table(spark, "append")
    rows = cleaning.to_lake_rows(cleaning.silver_sales(bronze(spark, SEED)), ON)
    reordered = rows.select(*reversed(rows.columns))
    assert lake.table_append(reordered, table) == 20
    assert lake.table_append(reordered, table) == 20
    back = lake.lake_scan(spark, table)
    assert back.count() == 40
    assert back.agg(F.sum("amount")).first()[0] == D("11406.20")
    assert back.where(F.col("processed_on") != ON).count() == 0


def test_full_refresh_is_repeatable(spark):
    extract = SEED + [(50, "bad", 101, 1, 1, "1.00", "1.00", 1, "Sul")]
    src = _source(spark, extract, [_lake_row(7, dt.date(2020, 5, 5))])
    first = _rows(loading.full_refresh_lake(spark, src, ON))
    second = _rows(loading.full_refresh_lake(spark, src, ON))
    assert first == second
    assert len(first) == 20
    assert 50 not in {r[0] for r in first}


def test_reload_day_partitions_keeps_other_days(spark):
    kept = _lake_row(500, dt.date(2020, 5, 5))
    replaced = _lake_row(501, dt.date(2023, 7, 13))
    src = _source(spark, SEED, [kept, kept, replaced])
    after = _rows(loading.reload_day_partitions(spark, src, ON))
    ids = [r[0] for r in after]
    assert ids.count(500) == 2
    assert 501 not in ids
    assert len(after) == 22


def test_partition_layout_and_leap_day(spark):
    extract = SEED + [(30, "2024-02-29", 101, 1, 1, "1.00", "1.00", 1, "Sul"), (31, None, 101, 1, 1, "1.00", "1.00", 1, "Sul")]
    src = _source(spark, extract)
    layout = {(r.sale_year, r.sale_month, r.sale_day): r.rows for r in loading.lake_partition_layout(spark, src).collect()}
    assert layout[(2024, 2, 29)] == 1
    assert sum(layout.values()) == 21
    assert all(None not in k for k in layout)
    # Folders on disk: unpadded keys, no folder for NULL keys.
    folders = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/lake_partition_layout-*/lake/year=*/month=*/day=*")
    names = {"/".join(f.split("/")[-3:]) for f in folders}
    assert "year=2024/month=2/day=29" in names
    assert "year=2023/month=7/day=13" in names
    assert not any("HIVE_DEFAULT" in n or "=0" in n for n in names)


def test_sorted_write_orders_rows_inside_files(spark):
    rows = [(i, f"2023-0{1 + i % 3}-0{1 + i % 2}", 101, 1, 1, "1.00", "1.00", 1, "Sul") for i in range(200, 0, -1)]
    df = cleaning.to_lake_rows(cleaning.silver_sales(bronze(spark, rows)), ON).repartition(7)
    path = f"{job_folder(spark, 'sorted')}/lake"
    lake.sorted_write(df, path)
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert files
    for f in files:
        ids = pq.read_table(f).column("sale_id").to_pylist()
        assert ids == sorted(ids)
    assert "sale_year=2023/sale_month=1/sale_day=1" in files[0] or any("sale_month=1/" in f for f in files)
    assert lake.read_lake_path(spark, path).count() == 200


def test_resume_after_interruption_equals_one_run(spark):
    extract = SEED + [(40, "2023-02-30", 101, 1, 1, "1.00", "1.00", 1, "Sul")]
    previous = [_lake_row(900, dt.date(2023, 5, 15)), _lake_row(900, dt.date(2023, 5, 15))]
    src = _source(spark, extract, previous)
    whole = _rows(loading.resume_interrupted_load(spark, src, ON))
    folder = job_folder(spark, "resume-test")
    for stop in (1, 2, 2):
        with pytest.raises(loading.LoadInterrupted):
            loading.resume_interrupted_load(spark, src, ON, folder=folder, stop_after_units=stop)
    resumed = _rows(loading.resume_interrupted_load(spark, src, ON, folder=folder))
    assert resumed == whole
    assert len(whole) == 22
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1


def test_apply_changes_twice_and_empty_days(spark):
    t = dt.datetime
    lake_rows = [_lake_row(1, dt.date(2023, 1, 1)), _lake_row(1, dt.date(2023, 1, 1)), _lake_row(2, dt.date(2023, 1, 2)),
                 _lake_row(3, dt.date(2023, 1, 3))]

    def event(cid, sid, op, at, date="2023-02-01", product=101):
        if op.upper() == "D":
            return (cid, sid, op, at, None, None, None, None, None, None, None, None)
        return (cid, sid, op, at, date, product, 1001, 2, D("5.00"), D("10.00"), 1, "Norte")

    changes = [
        event(1, 1, "u", t(2024, 1, 1)),               # moves sale 1 to another day; lower-case op
        event(2, 2, "D", t(2024, 1, 1)),                # deletes the only row of 2023-01-02
        event(3, 2, "U", t(2023, 12, 1)),               # older than the delete: ignored
        event(4, 3, "U", t(2024, 1, 1), product=None),  # not loadable: sale 3 removed, event rejected
        event(4, 3, "U", t(2024, 1, 1), product=None),  # redelivered copy
        event(5, 9, "I", t(2024, 1, 1), date="2023-03-03"),
    ]
    src = _source(spark, SEED[:1], lake_rows, changes)
    once = _rows(loading.apply_sale_changes(spark, src, ON))
    assert [(r[0], r[1]) for r in once] == [(1, dt.date(2023, 2, 1)), (9, dt.date(2023, 3, 3))]
    table, table_folder = _table(spark, "twice")
    lake.table_append(spark.createDataFrame(lake_rows, schema.LAKE_DDL), table, enforce=False)
    feed = spark.read.parquet(f"{src}/legacy_sale_changes.parquet")
    folder = job_folder(spark, "twice")
    loading.merge_into_lake(spark, table, feed, f"{folder}/rejected1", ON)
    loading.merge_into_lake(spark, table, feed, f"{folder}/rejected2", ON)
    assert _rows(lake.lake_scan(spark, table)) == once
    assert spark.read.parquet(f"{folder}/rejected2").collect()[0].reasons == ["null_product_id"]
    # The days that lost every row are gone from disk, not only from the catalog.
    assert glob.glob(f"{table_folder}/ns/**/sale_year=2023/sale_month=1/*", recursive=True) == []
    assert glob.glob(f"{table_folder}/ns/**/sale_year=2023/sale_month=2/sale_day=1/*.parquet", recursive=True)


def test_resume_after_catalog_loss(spark):
    """A restarted driver has a fresh catalog: the load finds its table's folder again."""
    previous = [_lake_row(900, dt.date(2023, 5, 15))]
    src = _source(spark, SEED, previous)
    whole = _rows(loading.resume_interrupted_load(spark, src, ON))
    folder = job_folder(spark, "resume-restart")
    with pytest.raises(loading.LoadInterrupted):
        loading.resume_interrupted_load(spark, src, ON, folder=folder, stop_after_units=3)
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            if t.tableType == "EXTERNAL" and db.name.startswith("sales_lake_"):
                spark.sql(f"DROP TABLE {db.name}.{t.name}")
    resumed = _rows(loading.resume_interrupted_load(spark, src, ON, folder=folder))
    assert resumed == whole


def test_odd_regions_round_trip(spark):
    # Region texts that a SQL-literal renderer would mangle; made up for the test.
    regions = [None, "d'Oeste", "São Paulo", "a(,b", "2021-03-05", "", "x" * 50]
    rows = [(i + 1, "2023-03-05", 101, 1, 1, "1.00", "1.00", 1, r) for i, r in enumerate(regions)]
    table, _ = _table(spark, "regions")
    lake.table_append(cleaning.to_lake_rows(cleaning.silver_sales(bronze(spark, rows)), ON), table)
    back = {r.sale_id: r.region for r in lake.lake_scan(spark, table).collect()}
    assert back == {i + 1: r for i, r in enumerate(regions)}


def test_shared_folder_is_stable(spark):
    from vendalake.session import shared_folder

    first = shared_folder(spark)
    assert shared_folder(spark) == first
    assert job_folder(spark, "a") != job_folder(spark, "a")
    assert job_folder(spark, "a").startswith(first)


def test_overlapping_overwrites_keep_every_other_day(spark):
    """Two jobs write different days of their tables at the same time, in one session."""
    days = [dt.date(2023, 1, d) for d in range(1, 9)]
    tables = [_table(spark, f"overlap{i}")[0] for i in range(4)]
    for table in tables:
        lake.table_append(spark.createDataFrame([_lake_row(d.day, d) for d in days], schema.LAKE_DDL), table)

    def rewrite(table):
        for day in days[:3]:
            lake.overwrite_partitions(spark.createDataFrame([_lake_row(100 + day.day, day)], schema.LAKE_DDL), table)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(rewrite, tables))
    for table in tables:
        assert sorted(r.sale_id for r in lake.lake_scan(spark, table).collect()) == [4, 5, 6, 7, 8, 101, 102, 103]


def test_overwrite_refuses_a_table_that_would_lose_days(spark):
    table = f"{unique_table_name('sales')}"
    spark.sql(f"CREATE TABLE {table} ({schema.LAKE_DDL}) USING parquet PARTITIONED BY (sale_year, sale_month, sale_day)")
    with pytest.raises(ValueError, match="other days"):
        lake.overwrite_partitions(spark.createDataFrame([_lake_row(1, dt.date(2023, 1, 1))], schema.LAKE_DDL), table)


def test_replace_drops_the_days_without_new_rows(spark):
    table, folder = _table(spark, "replace")
    lake.table_append(spark.createDataFrame([_lake_row(i, dt.date(2023, 1, i)) for i in (1, 2, 3)], schema.LAKE_DDL), table)
    new = [_lake_row(7, dt.date(2023, 1, 2)), _lake_row(8, dt.date(2023, 5, 5))]
    for _ in range(2):
        assert lake.replace_table(spark.createDataFrame(new, schema.LAKE_DDL), table) == 2
        assert _rows(lake.lake_scan(spark, table)) == sorted(new)
    none = spark.createDataFrame(new, schema.LAKE_DDL).repartition(2).where("sale_id < 0")
    assert lake.replace_table(none, table) == 0
    assert lake.lake_scan(spark, table).count() == 0


def test_quarantined_rows_stay_whole_and_counts_are_kept(spark):
    extract = SEED + [(50, "31/12/2023", None, 7, 1, "1.00", "2.00", 1, "Sul")]
    src = _source(spark, extract)
    table, folder = _table(spark, "quarantine")
    loading.quarantine_load(spark, spark.read.parquet(f"{src}/legacy_sales.parquet"), table, folder, ON)
    row = spark.read.parquet(f"{folder}/quarantine").first()
    assert (row.sale_id, row.raw_sale_date, row.amount, row.reasons) == (50, "31/12/2023", D("2.00"), ["null_sale_date", "null_product_id"])
    assert row.extracted_at is not None
    counts = spark.read.parquet(f"{folder}/counts").first()
    silver = cleaning.silver_sales(bronze(spark, extract)).count()
    assert (counts.appended, counts.quarantined) == (20, 1) and counts.appended + counts.quarantined == silver


def test_checked_extract_loads_whole(spark):
    src = _source(spark, SEED[:1], [_lake_row(900, dt.date(2023, 5, 15))])
    spark.createDataFrame(extract_rows(SEED), schema.EXTRACT_DDL).write.parquet(f"{src}/checked_sales.parquet")
    assert sum(r.units for r in loading.load_sales_lake(spark, src, ON).collect()) == 1 + sum(r[4] for r in SEED)


def test_jobs_work_on_an_existing_table(spark):
    """The rows of an existing table are merged, not those of the source folder's lake table."""
    stale = (1, dt.date(2023, 7, 13), 108, 1820, 8, D("50.64"), D("1.00"), 2, "Centro", dt.date(2024, 1, 1), 2023, 7, 13)
    same = (2, dt.date(2023, 7, 30), 104, 1290, 8, D("35.21"), D("281.68"), 18, "Oeste", dt.date(2024, 1, 1), 2023, 7, 30)
    other = _lake_row(900, dt.date(2023, 5, 15))
    src = _source(spark, [*SEED[:4], (60, None, 1, 1, 1, "1.00", "1.00", 1, "Sul")], [_lake_row(77, dt.date(2020, 1, 1))])
    table, _ = _table(spark, "existing")
    lake.table_append(spark.createDataFrame([stale, same, other, other, _lake_row(3, dt.date(2022, 1, 1)), _lake_row(3, dt.date(2022, 1, 1))], schema.LAKE_DDL), table)
    merged = _rows(upkeep.merge_extract_into_lake(spark, src, ON, table=table))
    assert [(r[0], r[1].isoformat(), r[9]) for r in merged] == [
        (1, "2023-07-13", ON), (2, "2023-07-30", dt.date(2024, 1, 1)), (3, "2023-09-13", ON), (4, "2023-05-15", ON),
        (900, "2023-05-15", dt.date(2024, 1, 1)), (900, "2023-05-15", dt.date(2024, 1, 1)),
    ]
    counts = [spark.read.parquet(f).first() for f in glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/merge_extract-*/counts")]
    assert (1, 2, 1) in [tuple(c) for c in counts]
    later = dt.date(2025, 1, 1)
    assert _rows(upkeep.merge_extract_into_lake(spark, src, later, table=table)) == merged


def test_repair_keeps_one_row_per_sale_and_few_files(spark):
    table, folder = _table(spark, "repair")
    day = dt.date(2023, 1, 1)
    rows = [_lake_row(1, day), _lake_row(1, day), _lake_row(1, day, amount="5.00"), _lake_row(2, day), _lake_row(3, dt.date(2023, 1, 2)), _lake_row(3, day)]
    for row in rows:
        lake.table_append(spark.createDataFrame([row], schema.LAKE_DDL), table)
    want = sorted([_lake_row(1, day, amount="5.00"), _lake_row(2, day), _lake_row(3, day)])
    for attempt, removed, differing in ((1, 3, 3), (2, 0, 0)):
        upkeep.repair_table(spark, table, f"{folder}/{attempt}")
        assert _rows(lake.lake_scan(spark, table)) == want
        assert spark.read.parquet(f"{folder}/{attempt}/counts").first().removed == removed
        assert spark.read.parquet(f"{folder}/{attempt}/removed").count() == differing
    assert len(glob.glob(f"{folder}/ns/**/*.parquet", recursive=True)) <= upkeep.FILES_PER_DAY
