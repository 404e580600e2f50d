"""Keyed state: what a stream remembers of each key, so that a micro-batch need not read what earlier ones stored.

Repeats of a key may arrive in any order, and the earliest row counts. State holds one row per key
in RocksDB, on the executors' disks, and a checkpoint uploads only what a batch changed;
the time of a batch therefore follows its own rows, not all rows so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own settings are put back afterwards."""
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    try:
        for name, value in _STATE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_earliest_rows(stream: DataFrame, key: str, at: str) -> DataFrame:
    """Of each micro-batch, the rows that are earlier by ``at`` than all rows of their ``key`` so far.

    An aggregation keeps the earliest row per key together with the time of the batch that
    brought it; a key is passed on only by that batch. Of rows with equal times the one that
    came first stays. ``_again`` marks keys that an earlier batch had too, and ``_latest`` is the
    latest time seen for the key, for ``stored_copies``. Run the query in update mode.
    """
    batch_time = F.current_timestamp()  # one value for the whole batch, also when it is run again
    rows = stream.withColumn("_batch", batch_time)
    known = rows.groupBy(key).agg(
        F.min_by(F.struct(*rows.columns), F.struct(at, "_batch")).alias("_first"),
        (F.min("_batch") < batch_time).alias("_again"),
        F.max(at).alias("_latest"),
    )
    return known.filter(F.col("_first._batch") == batch_time).select("_first.*", "_again", "_latest").drop("_batch")


def stored_copies(stored: DataFrame, new: DataFrame, key: str, at: str, day: str | None = None) -> DataFrame | None:
    """What earlier batches stored of the keys that ``new_earliest_rows`` marked as seen again; None without such keys.

    Their stored rows lie between the new time and the latest one, so only this span of ``stored``
    is read, by whole partitions where the UTC date of ``at`` is its partition column ``day``.
    """
    again = new.filter("_again")
    first, latest = again.agg(F.min(at), F.max("_latest")).first()
    if first is None:
        return None
    span = stored.filter(F.col(at).between(F.lit(first), F.lit(latest)))
    if day:
        span = span.filter(F.col(day).between(F.to_date(F.lit(first)), F.to_date(F.lit(latest))))
    return span.join(again.select(key), key, "left_semi")
