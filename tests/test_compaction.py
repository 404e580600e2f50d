"""Compacted ledgers show their readers the same rows, and lose no batch that arrives later."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwatch.functions.columns import utc_date
from cardwatch.plans.monitoring import LOG_COLUMNS
from cardwatch.sources.tables import read_table
from cardwatch.streaming import jobs
from tests.conftest import rows_of


def test_log_readers_see_the_same_rows_around_a_compaction(spark, odd, tmp_path):
    root = str(tmp_path / "log")
    jobs.prediction_log_compact(spark, odd, root)
    ledger = jobs.prediction_log_ledger(spark, root)
    stored = read_table(spark, odd, "prediction_log").select(*LOG_COLUMNS)
    wanted = rows_of(stored.groupBy("request_id").agg(F.min("predicted_at")).collect())
    read = lambda: rows_of(jobs.read_stream_log(spark, root).select("request_id", "predicted_at").collect())
    assert read() == wanted and ledger.read().count() == len(wanted)

    # A later batch repeats one request and brings a new one.
    one = jobs.read_stream_log(spark, root).limit(1)
    newer = one.withColumn("predicted_at", F.expr("predicted_at + interval 1 hour"))
    batch = newer.unionByName(newer.withColumn("request_id", F.lit("new request"))).withColumn("predicted_date", utc_date("predicted_at"))
    last = ledger.read().agg(F.max("batch_id")).first()[0]
    before = ledger.read()

    def merge(rows):
        ledger.write(last + 2, batch)  # arrives while the compaction runs
        return jobs.mon.first_predictions(rows)

    ledger.compact(merge, last + 1)
    assert before.count() == len(wanted)
    assert len(read()) == len(wanted) + 1 and set(wanted) < set(read())
    assert ledger.read().count() == len(wanted) + 2
    ledger.compact(lambda rows: rows.limit(0), last + 1)
    assert ledger.read().count() == len(wanted) + 2
    assert ledger.read(before=last + 2).count() == len(wanted)


def test_compacted_totals_equal_the_sum_of_all_changes(spark, odd, tmp_path):
    root = str(tmp_path)
    wanted = rows_of(jobs.stream_prediction_stats(spark, odd, root).collect())
    jobs.compact_stream_stats(spark, f"{root}/state", 0)
    assert rows_of(jobs.read_stream_stats(spark, f"{root}/state").collect()) == wanted
