"""Laws of jobs whose output is not fixed row by row, checked on the real tables."""

from __future__ import annotations

import itertools
import math
import time

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import monitoring as mon
from cardwatch.plans import labelled
from cardwatch.sources.tables import read_table


def test_seeded_shuffle_permutes_all_stored_rows(spark, odd):
    txns = read_table(spark, odd, "transactions")
    shuffled = labelled.seeded_shuffle(spark, odd)
    n = txns.count()
    stats = shuffled.agg(F.count(F.lit(1)), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(stats) == (n, n, 0, n - 1)
    assert shuffled.drop("position").exceptAll(txns).count() == 0
    assert txns.exceptAll(shuffled.drop("position")).count() == 0
    again = labelled.seeded_shuffle(spark, odd).withColumnRenamed("position", "p2")
    keys = [c for c in txns.columns]
    first = shuffled.groupBy(*keys).agg(F.sort_array(F.collect_list("position")).alias("p"))
    second = again.groupBy(*keys).agg(F.sort_array(F.collect_list("p2")).alias("p"))
    assert first.exceptAll(second).count() == 0


@pytest.mark.parametrize("window", [1, 3, 40])
def test_newest_first_predictions_equal_those_of_the_whole_log(spark, odd, window):
    log = read_table(spark, odd, "prediction_log")
    retries = log.withColumn("predicted_at", F.expr("predicted_at + interval 90 days"))
    for stored in (log, log.union(retries), log.limit(0)):
        keys = [[(r.request_id, r.predicted_at) for r in rows.collect()] for rows in (
            mon.newest(mon.first_predictions(stored), window, "predicted_at", "request_id"), mon.newest_first_predictions(stored, window))]
        assert keys[0] == keys[1]


@pytest.mark.parametrize("job", [
    "cardwatch.plans.evaluation.roc_auc",
    "cardwatch.plans.drift.ks_statistic",
    "cardwatch.plans.drift.drift_backfill_daily",
    "cardwatch.plans.features.point_in_time_join",
    "cardwatch.plans.labelled.seeded_shuffle",
    "cardwatch.plans.monitoring.prediction_stats_by_version",
])
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    import importlib

    from tests.conftest import rows_of

    module, name = job.rsplit(".", 1)
    fn = getattr(importlib.import_module(module), name)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of(fn(spark, odd).collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]
