"""The partitioned lake table: create, write, append, replace, overwrite days, scan.

The lake is a Parquet table partitioned by ``sale_year``, ``sale_month`` and ``sale_day``
(folders ``sale_year=2023/sale_month=7/sale_day=13``, no zero padding), registered in the
session catalog with a location. Writes are done by the executors; nothing passes through
the driver.

Writes ``rebalance`` on the partition keys first: each day's rows go to few tasks, so a
day's folder holds few files, and adaptive execution splits a day that is much larger than
the others instead of sending it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vendalake import schema


OVERWRITE_MODE = "partitionOverwriteMode"


class ContractViolation(RuntimeError):
    """A load was refused because a row breaks the lake contract; nothing was written."""


def create_lake_table(
    spark: SparkSession,
    table: str,
    location: str | None = None,
    namespace_location: str | None = None,
) -> None:
    """Create the namespace (at ``namespace_location``) and the partitioned lake table unless
    they exist; an existing table is left as it is.

    Without ``location`` the table is managed: it lives in the namespace's folder and
    dropping one of its partitions removes the partition's files. With ``location`` it is
    an external table over that folder, whose files Spark never deletes.

    The table itself says that an overwrite replaces only the days that the new rows have, so
    jobs that run side by side need no common session setting.
    """
    if "." in table:
        namespace = table.split(".")[0]
        where = f" LOCATION '{namespace_location}'" if namespace_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.LAKE_DDL}) USING parquet "
        f"OPTIONS ({OVERWRITE_MODE}='dynamic') PARTITIONED BY ({', '.join(schema.PARTITION_COLUMNS)}){where}"
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the day folders found under an external table's existing folder (after the
    table was created anew over data an earlier session wrote)."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def partitioned_write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = tuple(schema.PARTITION_COLUMNS),
    mode: str = "append",
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet in one folder per partition value.

    With ``sort_by`` the rows inside every data file are ordered by the partition keys and
    then ``sort_by`` (a per-task sort after the rebalance, no global sort).
    """
    parts = list(partition_by)
    out = rebalance(df, parts)
    if sort_by:
        out = out.sortWithinPartitions(*parts, *sort_by)
    out.write.mode(mode).partitionBy(*parts).parquet(path)


def sorted_write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = tuple(schema.PARTITION_COLUMNS),
    sort_by: Sequence[str] = ("sale_id",),
    mode: str = "append",
) -> None:
    """Partitioned write with rows ordered inside each file by the partition keys, then ``sort_by``."""
    partitioned_write(df, path, partition_by, mode, sort_by)


def enforce_contract(df: DataFrame) -> DataFrame:
    """Pass loadable rows through unchanged; make the query fail on the first row that breaks
    the contract. The check runs inside the write, so a refused load commits no file."""
    reasons = schema.broken_rules()
    message = F.concat(
        F.lit("lake contract refuses sale "),
        F.coalesce(F.col("sale_id").cast("string"), F.lit("NULL")),
        F.lit(": "),
        F.array_join(reasons, ", "),
    )
    checked = F.when(F.size(reasons) > 0, F.raise_error(message)).otherwise(F.col("sale_id"))
    return df.withColumn("sale_id", checked.cast("bigint"))


def _table_order(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Select ``df``'s columns by name in the table's column order (insertInto is positional)."""
    columns = spark.table(table).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack table columns {missing}")
    return df.select(*columns)


def _overwrite(rows: DataFrame, table: str) -> None:
    """Replace the days that ``rows`` has; ``rows`` may read the table."""
    details = {r.col_name: r.data_type for r in rows.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if f"{OVERWRITE_MODE}=dynamic" not in details.get("Storage Properties", ""):
        raise ValueError(f"{table} would lose its other days: create it with OPTIONS ({OVERWRITE_MODE}='dynamic')")
    rebalance(rows).write.insertInto(table, overwrite=True)


def rebalance(df: DataFrame, keys: Sequence[str] = tuple(schema.PARTITION_COLUMNS)) -> DataFrame:
    """Shuffle rows by the partition keys into ``spark.sql.shuffle.partitions`` parts before a
    write; adaptive execution merges small parts and splits a part holding a hot day."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", parts, *keys)


def table_append(df: DataFrame, table: str, enforce: bool = True) -> int:
    """Append rows to the lake table, matching columns by name; return the rows written.

    With ``enforce`` the whole append is refused (``ContractViolation``) when any row breaks
    the contract, and the table keeps exactly its previous rows.
    """
    spark = df.sparkSession
    rows = _table_order(spark, table, df)
    if enforce:
        rows = enforce_contract(rows)
    written = Observation("appended")
    rows = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    try:
        rebalance(rows).write.insertInto(table)
    except PySparkException as err:
        if "lake contract refuses" in str(err):
            raise ContractViolation(str(err).split("\n")[0]) from err
        raise
    return int(written.get["rows"])


def replace_table(df: DataFrame, table: str) -> int:
    """Replace every row of the lake table with ``df``; return the rows written.

    The new days are written first and the other days dropped afterwards, so that the table is
    never empty. A rerun with the same input leaves the same table.
    """
    spark = df.sparkSession
    rows = _table_order(spark, table, df)
    written = Observation("replaced")
    # The set of days is bounded by the calendar.
    rows = rows.observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set(day_key()).alias("days"))
    held = spark.table(table).select(*schema.PARTITION_COLUMNS).distinct().collect()
    _overwrite(rows, table)
    new_days = set(written.get["days"])
    old = [tuple(day) for day in held if day.sale_year * 10000 + day.sale_month * 100 + day.sale_day not in new_days]
    _drop_listed(spark, table, old)
    return int(written.get["rows"])


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the day partitions that ``df`` has rows for; other days keep their rows."""
    _overwrite(_table_order(df.sparkSession, table, df), table)


def drop_days(spark: SparkSession, table: str, days: DataFrame) -> int:
    """Remove the day partitions listed in ``days`` (columns sale_year, sale_month, sale_day).

    For a managed table one DDL statement drops them and Spark deletes their files. An
    external table keeps a dropped partition's files, which a later partition recovery
    would bring back, so each of its days is first overwritten with no rows. The list
    holds at most one row per calendar day, so it is collected to build the statements.
    """
    return _drop_listed(spark, table, [tuple(r) for r in days.select(*schema.PARTITION_COLUMNS).distinct().collect()])


def _drop_listed(spark: SparkSession, table: str, days: list[tuple[int, int, int]]) -> int:
    if not days:
        return 0
    specs = [f"PARTITION (sale_year={y}, sale_month={m}, sale_day={d})" for y, m, d in days]
    if spark.catalog.getTable(table).tableType == "EXTERNAL":
        columns = [f"CAST(NULL AS {kind}) AS {name}" for name, kind in spark.table(table).dtypes if name not in schema.PARTITION_COLUMNS]
        nothing = f"SELECT {', '.join(columns)} WHERE false"
        for spec in specs:  # one after the other: writes to one table share its temporary folder
            spark.sql(f"INSERT OVERWRITE TABLE {table} {spec} {nothing}")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")
    return len(specs)


def lake_scan(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the lake table back, partition columns included; Spark prunes unused columns."""
    df = spark.table(table)
    return df.select(*columns) if columns else df.select(*schema.LAKE_COLUMNS)


def read_lake_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned lake folder by path, with the lake's column types."""
    return spark.read.schema(schema.LAKE_DDL).parquet(path).select(*schema.LAKE_COLUMNS)


def day_key(year: Column | str = "sale_year", month: Column | str = "sale_month", day: Column | str = "sale_day") -> Column:
    """``yyyymmdd`` as an integer, computed from the partition columns only."""
    col = lambda c: F.col(c) if isinstance(c, str) else c
    return col(year) * 10000 + col(month) * 100 + col(day)


def days_filter(days: DataFrame) -> Column:
    """A filter on the partition columns that keeps exactly the listed days.

    The list has at most one row per calendar day, so it is collected; a predicate that
    references only partition columns lets Spark skip every other day folder when it lists
    the table.
    """
    keys = sorted({r[0] for r in days.select(day_key().alias("k")).distinct().collect()})
    return day_key().isin(keys) if keys else F.lit(False)


def month_scan(lake: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one month (partition pruning applies when ``lake`` is a partitioned table)."""
    return lake.where((F.col("sale_year") == year) & (F.col("sale_month") == month))


def partition_layout(spark: SparkSession, path: str, folders: Sequence[str] = tuple(schema.PARTITION_COLUMNS)) -> DataFrame:
    """Rows per partition folder of a written lake, with the keys read back from the path.

    ``folders`` are the names that the folders carry for year, month and day. Rows are counted per file,
    and only the files' paths are parsed.
    """
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    keys = [
        F.regexp_extract("file", f"/{folder}=([^/]+)/", 1).cast("int").alias(name)
        for folder, name in zip(folders, schema.PARTITION_COLUMNS)
    ]
    return files.groupBy(*keys).agg(F.sum("rows").alias("rows"))
