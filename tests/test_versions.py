"""Which version of a sale wins when several sources hold it."""

import datetime as dt
from decimal import Decimal as D

from tests.rows import bronze
from vendalake import schema
from vendalake.operators.versions import newest_versions

DAY = dt.datetime(2024, 1, 10)


def test_newest_version_of_each_sale(spark):
    pull = lambda i, amount, at, date="2023-01-01": (i, date, 101, 1, 1, "1.00", amount, 1, "Sul", at)
    event = lambda n, i, op, amount: (n, i, op, DAY, "2023-01-01", 101, 1, 1, D("1.00"), D(amount), 1, "Sul")
    stored = lambda i, amount, on: (i, dt.date(2023, 1, 1), 101, 1, 1, D("1.00"), D(amount), 1, "Sul", on, 2023, 1, 1)
    first = bronze(spark, [pull(1, "1.00", DAY), pull(2, "2.00", DAY), pull(3, "3.00", DAY), pull(5, "9.00", DAY), pull(6, "6.00", None)])
    second = bronze(spark, [pull(2, "2.50", DAY + dt.timedelta(1), "no date"), pull(5, "5.00", DAY)])
    feed = spark.createDataFrame([event(1, 1, "u", "1.10"), event(2, 1, "U", "1.20"), event(3, 4, "d", "4.00")], schema.CHANGES_DDL)
    lake = spark.createDataFrame(
        [stored(3, "3.30", DAY.date()), stored(4, "4.40", None), stored(6, "6.60", None), stored(7, "7.70", DAY.date())], schema.LAKE_DDL
    )
    got = {r.sale_id: (r.source, r.op, r.amount, r.reasons) for r in newest_versions(lake, [first, second], feed).collect()}
    assert got == {
        1: ("changes", "U", D("1.20"), []),  # an event beats a pull of the same time, the later event the earlier
        2: ("extract", None, D("2.50"), ["null_sale_date"]),  # the newest version decides, loadable or not
        3: ("extract", None, D("3.00"), []),  # a pull beats the lake
        4: ("changes", "D", D("4.00"), []),  # deleted
        5: ("extract", None, D("5.00"), []),  # silver order
        6: ("extract", None, D("6.00"), []),  # no time known on either side
        7: ("lake", None, D("7.70"), []),
    }
