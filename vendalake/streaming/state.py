"""Keyed "best row so far" state for streams whose rows arrive in any order.

A streaming aggregation ``groupBy(key).agg(min(struct(order..., payload...)))`` keeps, in
Spark's checkpointed state store, the winning row of every key. In update mode each
micro-batch emits the keys that have a new winner, so that copies which change nothing cost the
sinks nothing. The state holds one row per key and never shrinks: a better copy of any key may
still arrive, so no watermark can retire it. It is kept in RocksDB, on the executors' disks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ordering_struct(order: Sequence[str], payload: Sequence[str], descending: bool = False) -> Column:
    """Struct whose natural order is ``ORDER BY order`` (ascending NULLs last, or descending
    NULLs last), carrying the ``payload`` columns after the keys.

    Struct comparison puts NULL fields first, so ascending keys are encoded as
    (is_null, value) pairs; for descending keys (taken with ``max``) NULL-first is already
    NULL-last.
    """
    fields = []
    for i, name in enumerate(order):
        if not descending:
            fields.append(F.col(name).isNull().alias(f"_o{i}_null"))
        fields.append(F.col(name).alias(f"_o{i}"))
    fields += [F.col(c).alias(c) for c in payload]
    return F.struct(*fields)


def best_per_key(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    descending: bool = False,
    seen: Column | None = None,
) -> DataFrame:
    """Per ``key``, the first row by ``order`` (the last one when ``descending``), whenever it changes.

    Output columns are ``key`` and the winner's ``payload`` columns. With ``seen``, a column of that
    name lists every value this expression had in any row of the key, NULLs left out.

    The start time of the micro-batch that brought a row is its last sort key, so that of equal rows
    the one that came first stays. A batch run again after a failure keeps its start time.
    """
    now = F.unix_micros(F.current_timestamp())
    ordered = ordering_struct(order, payload, descending)
    pick = F.max if descending else F.min
    best = stream.withColumn("_arrival", -now if descending else now).groupBy(key).agg(
        pick(F.struct(ordered.alias("row"), "_arrival")).alias("_best"),
        *([F.collect_set(seen).alias("seen")] if seen is not None else []),
    )
    return best.where(F.abs("_best._arrival") == now).select(
        key, *[F.col(f"_best.row.{c}").alias(c) for c in payload if c != key], *(["seen"] if seen is not None else [])
    )


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within this block keep their state in RocksDB instead of executor memory."""
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_KEY, before)
