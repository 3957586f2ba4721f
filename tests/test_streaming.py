"""Streams: the final result does not depend on arrival order, batching or restarts."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from tests.rows import extract_rows
from vendalake import schema
from vendalake.operators import changes as change_ops
from vendalake.plans import loading
from vendalake.session import job_folder
from vendalake.streaming import jobs

T0 = dt.datetime(2024, 1, 1, 10, 0)


def _hours(h):
    return T0 + dt.timedelta(hours=h)


# Pulls made up for the tests: (id, date, product, customer, qty, price, amount, seller,
# region, pulled); "bad" is a deliberately unparsable date.
PULLS = [
    (1, "2023-01-01", 101, 1, 1, "10.00", "10.00", 1, "Sul", _hours(5)),
    (1, "2023-01-02", 101, 1, 1, "10.00", "99.00", 1, "Sul", _hours(1)),  # earliest pull wins, arrives last
    (2, "2023-01-01", 101, 1, 1, "10.00", "20.00", 1, "Sul", _hours(2)),
    (2, "2023-01-01", 101, 1, 1, "10.00", "20.00", 1, "Sul", _hours(2)),  # exact copy
    (3, "bad", 101, 1, 1, "10.00", "30.00", 1, "Sul", _hours(3)),
    (4, "2023-01-03", None, 1, 1, "10.00", "40.00", 1, "Sul", _hours(4)),
    (4, "2023-01-03", 101, 1, 1, "10.00", "41.00", 1, "Sul", _hours(6)),
]


def _stream_source(spark, batches):
    """A source folder whose extract is a folder of files, one per arrival batch."""
    folder = tempfile.mkdtemp(prefix="vendalake-stream-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(extract_rows(rows), schema.EXTRACT_DDL).coalesce(1).write.mode("append").parquet(
            f"{folder}/legacy_sales.parquet"
        )
    return folder


def _daily(df):
    return sorted((str(r.sale_date), r.sale_count, r.revenue) for r in df.collect())


def test_daily_sales_is_order_and_restart_independent(spark):
    expected = [("2023-01-01", 1, D("20.00")), ("2023-01-02", 1, D("99.00")), ("2023-01-03", 1, D("40.00")), ("None", 1, D("30.00"))]
    one = _stream_source(spark, [PULLS])
    assert _daily(jobs.stream_daily_sales(spark, one)) == expected
    # Reversed arrival, one file per micro-batch, stopped and restarted half way.
    reversed_src = _stream_source(spark, [[r] for r in reversed(PULLS[3:])])
    folder = job_folder(spark, "daily-restart")
    jobs.stream_daily_sales(spark, reversed_src, folder=folder, max_files_per_trigger=1)
    for r in reversed(PULLS[:3]):
        spark.createDataFrame(extract_rows([r]), schema.EXTRACT_DDL).coalesce(1).write.mode("append").parquet(
            f"{reversed_src}/legacy_sales.parquet"
        )
    assert _daily(jobs.stream_daily_sales(spark, reversed_src, folder=folder, max_files_per_trigger=1)) == expected


def test_lake_ingest_replaces_and_quarantines(spark):
    src = _stream_source(spark, [[r] for r in PULLS])
    on = dt.date(2024, 6, 30)
    lake_rows = jobs.stream_lake_ingest(spark, src, on=on, max_files_per_trigger=2).collect()
    got = sorted((r.sale_id, str(r.sale_date), r.amount) for r in lake_rows)
    # Sale 3 has no date and sale 4's earliest pull has no product: both quarantined.
    assert got == [(1, "2023-01-02", D("99.00")), (2, "2023-01-01", D("20.00"))]
    assert {r.processed_on for r in lake_rows} == {on}


def test_a_sale_is_never_in_lake_and_quarantine(spark):
    """Pulls made up for the test: the earliest one decides, and it arrives last."""
    late, early = dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 1)
    good = lambda i, at: (i, "2023-01-01", 101, 1, 1, "1.00", "1.00", 1, "Sul", at)
    bad = lambda i, at: (i, "01/01/2023", 101, 1, 1, "1.00", "1.00", 1, "Sul", at)
    src = _stream_source(spark, [[bad(1, late), good(2, late)], [good(1, early), bad(2, early)]])
    folder = job_folder(spark, "ingest-quarantine")
    stored = jobs.stream_lake_ingest(spark, src, on=dt.date(2024, 6, 30), folder=folder, max_files_per_trigger=1)
    assert [r.sale_id for r in stored.collect()] == [1]
    assert [(r.sale_id, r.raw_sale_date, r.reasons) for r in jobs.quarantined_sales(spark, folder).collect()] == [(2, "01/01/2023", ["null_sale_date"])]


def test_change_upsert_matches_batch_merge(spark):
    t = dt.datetime
    lake_rows = [
        (1, dt.date(2023, 1, 1), 101, 1, 1, D("1.00"), D("1.00"), 1, "Sul", dt.date(2024, 1, 1), 2023, 1, 1),
        (2, dt.date(2023, 1, 2), 101, 1, 1, D("1.00"), D("2.00"), 1, "Sul", dt.date(2024, 1, 1), 2023, 1, 2),
    ]
    events = [
        (1, 1, "U", t(2024, 1, 2), "2023-01-05", 101, 1, 1, D("1.00"), D("5.00"), 1, "Norte"),
        (2, 1, "U", t(2024, 1, 1), "2023-01-04", 101, 1, 1, D("1.00"), D("4.00"), 1, "Norte"),
        (3, 2, "d", t(2024, 1, 3), None, None, None, None, None, None, None, None),
        (4, 5, "I", t(2024, 1, 3), "2023-01-07", 101, 1, 1, D("1.00"), D("7.00"), 1, "Leste"),
        (4, 5, "I", t(2024, 1, 3), "2023-01-07", 101, 1, 1, D("1.00"), D("7.00"), 1, "Leste"),
    ]
    folder = tempfile.mkdtemp(prefix="vendalake-changes-")
    spark.createDataFrame(lake_rows, schema.LAKE_DDL).write.parquet(f"{folder}/lake_sales.parquet")
    # Newest events first, one per micro-batch: the older update must not win.
    for e in sorted(events, key=lambda e: e[3], reverse=True):
        spark.createDataFrame([e], schema.CHANGES_DDL).coalesce(1).write.mode("append").parquet(
            f"{folder}/legacy_sale_changes.parquet"
        )
    on = dt.date(2024, 6, 30)
    streamed = sorted(tuple(r) for r in jobs.stream_change_upsert(spark, folder, on=on, max_files_per_trigger=1).collect())
    batch = sorted(tuple(r) for r in loading.apply_sale_changes(spark, folder, on).collect())
    assert streamed == batch
    assert [(r[0], r[6]) for r in streamed] == [(1, D("5.00")), (5, D("7.00"))]
    assert change_ops.last_events(spark.read.parquet(f"{folder}/legacy_sale_changes.parquet")).count() == 3


def test_windowed_revenue_drops_rows_behind_the_watermark(spark):
    rows = [
        (1, "2023-01-01", 101, 1, 1, "1.00", "1.00", 1, "Sul", _hours(0)),
        (2, "2023-01-01", 101, 1, 1, "1.00", "2.00", 1, "Sul", _hours(10)),
        (5, "2023-01-01", 101, 1, 1, "1.00", "16.00", 1, "Sul", _hours(10.5)),
        (3, "2023-01-01", 101, 1, 1, "1.00", "4.00", 1, "Sul", _hours(1)),  # 9 hours late: dropped
        (4, "2023-01-01", 101, 1, 1, "1.00", "8.00", 1, "Sul", _hours(9)),  # 1 hour late: kept
        (4, "2023-01-01", 101, 1, 1, "1.00", "8.00", 1, "Sul", _hours(9)),  # exact copy: dropped
    ]
    src = _stream_source(spark, [[r] for r in rows])
    got = {(str(r.window_start), r.rows, r.revenue) for r in jobs.stream_windowed_revenue_watermark(
        spark, src, max_files_per_trigger=1).collect()}
    assert got == {(str(_hours(0)), 1, D("1.00")), (str(_hours(10)), 2, D("18.00")), (str(_hours(9)), 1, D("8.00"))}


def test_change_upsert_survives_restart_with_fresh_catalog(spark):
    t = dt.datetime
    lake_rows = [
        (1, dt.date(2023, 1, 1), 101, 1, 1, D("1.00"), D("1.00"), 1, "Sul", dt.date(2024, 1, 1), 2023, 1, 1),
        (2, dt.date(2023, 1, 2), 101, 1, 1, D("1.00"), D("2.00"), 1, "Sul", dt.date(2024, 1, 1), 2023, 1, 2),
    ]
    first = [(1, 2, "D", t(2024, 1, 1), None, None, None, None, None, None, None, None)]
    later = [
        (2, 1, "U", t(2024, 1, 2), "2023-01-09", 101, 1, 1, D("1.00"), D("9.00"), 1, "Norte"),
        (3, 7, "I", t(2024, 1, 2), "2023-01-07", 101, 1, 1, D("1.00"), D("7.00"), 1, "Leste"),
    ]
    src = tempfile.mkdtemp(prefix="vendalake-restart-")
    spark.createDataFrame(lake_rows, schema.LAKE_DDL).write.parquet(f"{src}/lake_sales.parquet")
    spark.createDataFrame(first, schema.CHANGES_DDL).coalesce(1).write.parquet(f"{src}/legacy_sale_changes.parquet")
    on = dt.date(2024, 6, 30)
    folder = job_folder(spark, "upsert-restart")
    after_first = jobs.stream_change_upsert(spark, src, on=on, folder=folder)
    assert [r.sale_id for r in after_first.collect()] == [1]
    # A new driver: the catalog no longer knows the table.
    for db in spark.catalog.listDatabases():
        if db.name.startswith("sales_lake_"):
            for tbl in spark.catalog.listTables(db.name):
                if tbl.name == "stream_change_upsert":
                    spark.sql(f"DROP TABLE {db.name}.{tbl.name}")
    spark.createDataFrame(later, schema.CHANGES_DDL).coalesce(1).write.mode("append").parquet(
        f"{src}/legacy_sale_changes.parquet"
    )
    final = sorted((r.sale_id, str(r.sale_date), r.amount) for r in jobs.stream_change_upsert(
        spark, src, on=on, folder=folder).collect())
    assert final == [(1, "2023-01-09", D("9.00")), (7, "2023-01-07", D("7.00"))]
    batch = sorted((r.sale_id, str(r.sale_date), r.amount) for r in loading.apply_sale_changes(spark, src, on).collect())
    assert final == batch


def test_daily_sales_runs_continuously(spark):
    src = _stream_source(spark, [PULLS[:3]])
    job = jobs.daily_sales_job(spark, src, folder=job_folder(spark, "daily-continuous"))
    query = job.start({"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert _daily(job.result()) == [("2023-01-01", 1, D("20.00")), ("2023-01-02", 1, D("99.00"))]
        spark.createDataFrame(extract_rows(PULLS[3:]), schema.EXTRACT_DDL).coalesce(1).write.mode("append").parquet(
            f"{src}/legacy_sales.parquet"
        )
        query.processAllAvailable()
        assert _daily(job.result()) == [
            ("2023-01-01", 1, D("20.00")), ("2023-01-02", 1, D("99.00")), ("2023-01-03", 1, D("40.00")), ("None", 1, D("30.00"))
        ]
    finally:
        query.stop()
