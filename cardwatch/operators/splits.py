"""Time-ordered train/test split of labelled transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.ordering import TimeCutoff, time_cutoff


@dataclass(frozen=True)
class TimeSplit:
    """The first ``floor(fraction * n)`` distinct transactions by (time, id) train; the rest test.

    The split is a cutoff key, so each part is a filter on the source table
    (pushed down to the Parquet scan) followed by de-duplication of copies.
    """

    source: DataFrame
    cutoff: TimeCutoff
    ts: str = "event_timestamp"
    key: str = "txn_id"
    copies: bool = True  # whether the source may hold copies

    @property
    def is_train(self) -> Column:
        return self.cutoff.is_first(self.ts, self.key)

    @property
    def train(self) -> DataFrame:
        return self.once(self.delivered_train)

    @property
    def delivered_train(self) -> DataFrame:
        """The training part with its copies, for what copies do not change, such as distinct values or the last time."""
        return self.source.filter(self.is_train)

    @property
    def test(self) -> DataFrame:
        return self.once(self.delivered_test)

    @property
    def delivered_test(self) -> DataFrame:
        """The test part with its copies."""
        return self.source.filter(~self.is_train)

    @property
    def distinct(self) -> DataFrame:
        return self.once(self.source)

    def once(self, rows: DataFrame) -> DataFrame:
        """``rows``, made from rows of the source, without copies."""
        return rows.dropDuplicates([self.key]) if self.copies else rows

    def both(self) -> tuple[DataFrame, DataFrame]:
        """(train, test) as filters of one de-duplicated table, for jobs that read both parts.

        Both parts share one scan and one de-duplication; ``train`` and
        ``test`` alone push the cutoff into the scan instead.
        """
        labelled = self.labelled("_split")
        train = labelled.filter(F.col("_split") == "train").drop("_split")
        test = labelled.filter(F.col("_split") == "test").drop("_split")
        return train, test

    def labelled(self, name: str = "split") -> DataFrame:
        """All distinct transactions with a ``split`` column of 'train' or 'test'."""
        return self.distinct.withColumn(
            name, F.when(self.is_train, F.lit("train")).otherwise(F.lit("test"))
        )


def split_by_time(
    transactions: DataFrame,
    fraction: float = 0.8,
    ts: str = "event_timestamp",
    key: str = "txn_id",
) -> TimeSplit:
    """Split by time without validating first: every distinct row takes part, dirty or not."""
    return TimeSplit(transactions, time_cutoff(transactions, ts, key, fraction), ts, key)
