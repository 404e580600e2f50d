"""What the jobs write: quarantine and scoring input, partitioned logs, split files, feature tables, reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import features, labelled, monitoring, quality, scoring
from cardwatch.sources.tables import read_csv, read_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_quarantine_and_scoring_input_partition_the_requests(spark, odd):
    out = scratch()
    quarantined = quality.request_quarantine(spark, odd, out_dir=out)
    valid = spark.read.parquet(f"{out}/scoring_input")
    requests = read_table(spark, odd, "scoring_requests")
    assert quarantined.count() + valid.count() == requests.count()
    pairs = quarantined.select("request_id", "received_at").intersect(valid.select("request_id", "received_at"))
    assert pairs.count() == 0
    assert quarantined.filter(F.size("errors") == 0).count() == 0


def test_prediction_log_is_partitioned_by_utc_date(spark, sf001):
    path = scratch() + "/log"
    monitoring.prediction_log_append(spark, sf001, log_path=path)
    dates = sorted(d for d in os.listdir(path) if d.startswith("predicted_date="))
    assert dates and all(len(d.split("=")[1]) == 10 for d in dates)
    stored = spark.read.parquet(path)
    assert stored.filter(F.to_date("predicted_at") != F.col("predicted_date")).count() == 0


def test_split_files_round_trip(spark, odd):
    out = scratch()
    split = labelled.train_test_split(spark, odd, out_dir=out)
    from tests.conftest import rows_of

    rows = split.collect()
    for part in ("train", "test"):
        written = rows_of(read_csv(spark, f"{out}/{part}").collect())
        expected = rows_of([tuple(r)[:-1] for r in rows if r["split"] == part])
        assert written == expected


def test_feature_build_refuses_other_splits(spark, sf001):
    with pytest.raises(ValueError):
        features.merchant_feature_build(spark, sf001, split="test")


def test_batch_scoring_rerun_logs_each_request_once(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.001"
    out = scratch()
    first = scoring.batch_scoring(spark, folder, out_dir=out)
    first_rows = sorted(map(repr, first.collect()))
    log_path = f"{out}/prediction_log"
    logged = monitoring.read_prediction_log(spark, log_path)
    assert logged.count() == len(first_rows) == logged.select("request_id").distinct().count()
    second = scoring.batch_scoring(spark, folder, out_dir=scratch())
    assert sorted(map(repr, second.collect())) == first_rows
    monitoring.append_predictions(spark, logged, log_path)
    assert monitoring.read_prediction_log(spark, log_path).count() == len(first_rows)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() > 0
    assert quarantined.join(first, "request_id", "left_semi").count() == 0
