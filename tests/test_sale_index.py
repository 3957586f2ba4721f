"""The sale-to-day index: lookups find the days that hold a sale, whatever the number of buckets."""

import datetime as dt
from decimal import Decimal as D

import pytest

from vendalake import schema
from vendalake.session import job_folder
from vendalake.sources import sale_index


def _row(sale_id, day):
    return (sale_id, day, 101, 1, 1, D("1.00"), D("1.00"), 1, "Sul", dt.date(2024, 1, 1), day.year, day.month, day.day)


def _days(spark, path, ids):
    found = sale_index.lookup_days(spark, path, spark.createDataFrame([(i,) for i in ids], "sale_id BIGINT"))
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("rows_per_bucket", [5, 1000])
def test_lookup(spark, rows_per_bucket):
    path = f"{job_folder(spark, 'index')}/sale_index"
    rows = [_row(i, dt.date(2023, 1, 1 + i % 5)) for i in range(1, 41)] + [_row(3, dt.date(2023, 2, 1)), _row(None, dt.date(2023, 3, 1))]
    assert not sale_index.index_exists(spark, path)
    sale_index.build_index(spark.createDataFrame(rows, schema.LAKE_DDL), path, rows_per_bucket)
    assert sale_index.index_exists(spark, path)
    assert _days(spark, path, [3]) == [(2023, 1, 4), (2023, 2, 1)]
    assert _days(spark, path, [3, 4, 8, 999]) == [(2023, 1, 4), (2023, 1, 5), (2023, 2, 1)]
    assert _days(spark, path, [999]) == []


def test_index_of_an_empty_lake(spark):
    path = f"{job_folder(spark, 'index')}/sale_index"
    sale_index.build_index(spark.createDataFrame([], schema.LAKE_DDL), path)
    assert sale_index.index_exists(spark, path)
    assert _days(spark, path, [1]) == []
