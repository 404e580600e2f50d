"""Registered versions score with their own saved forest; forests and streams do not depend on how tables are stored."""

from __future__ import annotations

import shutil

import pandas as pd
import pytest
from cardwatch.plans import models
from cardwatch.streaming import jobs


def walk(nodes, row):
    """The forest's probability for one row, node by node."""
    trees = {}
    for n in nodes:
        trees.setdefault(n["tree"], {})[n["node"]] = n
    shares = []
    for tree in trees.values():
        n = tree[0]
        while n["input"] is not None:
            n = tree[n["left"] if row[n["input"]] <= n["split"] else n["right"]]
        shares.append(n["fraud_share"])
    return sum(shares) / len(shares)


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    one, many = tmp_path / "one", tmp_path / "many"
    one.mkdir()
    shutil.copy(f"{sf001}/account_features.parquet", one)
    spark.read.parquet(f"{sf001}/account_features.parquet").repartition(3).write.parquet(f"{many}/account_features.parquet")
    results = [sorted(map(str, jobs.stream_feature_snapshot(spark, str(folder)).collect())) for folder in (one, many)]
    assert results[0] == results[1] and results[0]


def test_promotion_moves_the_alias_and_scoring_follows(spark, sf001, tmp_path):
    before = models.champion_resolve(spark, sf001).first().model_version
    version = next(r.model_version for r in models.model_runs(spark, sf001).where("model_version is not null").collect() if r.model_version != before)
    path = str(tmp_path / "another")
    promoted = models.promote_version(spark, sf001, version, registry=path).collect()
    assert [r.model_version for r in promoted if "champion" in r.aliases] == [version]
    assert models.champion_resolve(spark, sf001, path).first().model_version == version
    assert models.score_with_champion(spark, sf001, path).first().model_version == version
    # Without a path the session's own registry counts, which the promotion above left alone.
    assert models.champion_resolve(spark, sf001).first().model_version == before
    again = models.promote_version(spark, sf001, version).collect()
    assert sorted(map(str, again)) == sorted(map(str, promoted))
    assert models.champion_resolve(spark, sf001).first().model_version == version
    with pytest.raises(LookupError):
        models.promote_version(spark, sf001, "no such version")
