"""JDBC option building (no database is started by the tests)."""

import pytest

from vendalake.sources import jdbc


def test_partitioned_read_options():
    opts = jdbc.read_options(
        "jdbc:sqlite:/data/sales.db", "sales", driver="org.sqlite.JDBC",
        custom_schema=jdbc.LEGACY_CUSTOM_SCHEMA, partition_column="sale_id",
        lower_bound=1, upper_bound=1000, num_partitions=8,
    )
    assert opts["partitionColumn"] == "sale_id" and opts["numPartitions"] == "8"
    assert "sale_date STRING" in opts["customSchema"] and "amount DECIMAL(10,2)" in opts["customSchema"]
    assert opts["driver"] == "org.sqlite.JDBC"


def test_partition_column_needs_bounds():
    with pytest.raises(ValueError):
        jdbc.read_options("jdbc:x", "t", partition_column="sale_id")


def test_write_options_batch_size():
    opts = jdbc.write_options("jdbc:x", "t", 10, truncate="true")
    assert opts == {"url": "jdbc:x", "dbtable": "t", "batchsize": "10", "truncate": "true"}


def test_bounds_are_looked_up_by_the_database():
    """The scan's options, with the bounds query answered by hand."""
    seen = []

    class Reader:
        read = property(lambda self: self)
        low, high = 5, 905

        def format(self, kind):
            return self

        def options(self, **options):
            seen.append(options)
            return self

        load = first = lambda self: self

    jdbc.parallel_scan(Reader(), "jdbc:x", "sales", num_partitions=4, driver="d")
    assert seen[0]["dbtable"] == "(SELECT min(sale_id) AS low, max(sale_id) AS high FROM sales) ends"
    assert (seen[1]["lowerBound"], seen[1]["upperBound"], seen[1]["numPartitions"], seen[1]["driver"]) == ("5", "905", "4", "d")
