"""Small sales tables built by the tests.

The seed and sample rows are the example data of the original exercise; every other row
the tests build (bad dates, odd regions, odd quantities) is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vendalake import schema

PULLED = dt.datetime(2024, 1, 2, 3, 4, 5)

# The 20-row seed of the legacy sales table: id, date text, product, customer, quantity,
# unit price, total, seller, region.
SEED = [
    (1, "2023-07-13", 108, 1820, 8, "50.64", "405.12", 2, "Centro"),
    (2, "2023-07-30", 104, 1290, 8, "35.21", "281.68", 18, "Oeste"),
    (3, "2023-09-13", 102, 1078, 4, "31.20", "124.80", 7, "Centro"),
    (4, "2023-05-15", 101, 1958, 8, "63.33", "506.64", 14, "Leste"),
    (5, "2023-03-22", 107, 1891, 1, "45.58", "45.58", 7, "Leste"),
    (6, "2023-02-20", 101, 1733, 6, "66.55", "399.30", 3, "Oeste"),
    (7, "2023-11-24", 106, 1115, 6, "70.34", "422.04", 19, "Centro"),
    (8, "2023-04-11", 109, 1340, 9, "49.69", "447.21", 12, "Norte"),
    (9, "2023-10-08", 104, 1412, 1, "68.71", "68.71", 11, "Oeste"),
    (10, "2023-02-02", 106, 1471, 3, "14.93", "44.79", 6, "Oeste"),
    (11, "2023-04-21", 105, 1968, 8, "33.50", "268.00", 4, "Oeste"),
    (12, "2023-01-13", 107, 1615, 10, "81.50", "815.00", 17, "Leste"),
    (13, "2023-09-03", 106, 1140, 3, "26.72", "80.16", 10, "Sul"),
    (14, "2023-04-30", 105, 1306, 5, "96.39", "481.95", 20, "Centro"),
    (15, "2023-01-21", 108, 1772, 5, "39.25", "196.25", 1, "Norte"),
    (16, "2023-05-31", 110, 1226, 7, "79.47", "556.29", 14, "Oeste"),
    (17, "2023-08-20", 104, 1668, 3, "49.43", "148.29", 13, "Leste"),
    (18, "2023-09-23", 105, 1879, 1, "61.15", "61.15", 16, "Norte"),
    (19, "2023-03-05", 101, 1895, 2, "27.39", "54.78", 8, "Centro"),
    (20, "2023-05-24", 109, 1608, 8, "36.92", "295.36", 9, "Sul"),
]

# The 10-row sample of the brief: several sales on one day.
SAMPLE = [
    (1, "2023-01-15", 101, 1001, 2, "50.00", "100.00", 5, "Sul"),
    (2, "2023-01-16", 102, 1002, 1, "75.50", "75.50", 6, "Sudeste"),
    (3, "2023-01-16", 103, 1003, 3, "25.00", "75.00", 5, "Sul"),
    (4, "2023-01-17", 101, 1004, 1, "50.00", "50.00", 7, "Norte"),
    (5, "2023-01-17", 104, 1002, 2, "30.00", "60.00", 6, "Sudeste"),
    (6, "2023-01-18", 102, 1005, 1, "75.50", "75.50", 8, "Nordeste"),
    (7, "2023-01-18", 103, 1001, 2, "25.00", "50.00", 5, "Sul"),
    (8, "2023-01-19", 104, 1003, 4, "30.00", "120.00", 7, "Norte"),
    (9, "2023-01-19", 101, 1002, 1, "50.00", "50.00", 6, "Sudeste"),
    (10, "2023-01-20", 102, 1004, 2, "75.50", "151.00", 8, "Nordeste"),
]


def _money(v):
    return None if v is None else Decimal(v)


def extract_rows(rows, pulled=PULLED):
    """Extract rows from (id, date, product, customer, qty, price, amount, seller, region[, pulled])."""
    out = []
    for r in rows:
        at = r[9] if len(r) > 9 else pulled
        out.append((r[0], r[1], r[2], r[3], r[4], _money(r[5]), _money(r[6]), r[7], r[8], at))
    return out


def bronze(spark, rows, pulled=PULLED):
    return spark.createDataFrame(extract_rows(rows, pulled), schema.EXTRACT_DDL)
