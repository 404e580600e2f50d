"""Each job with a reference SQL constant returns the same rows as that SQL run by DuckDB.

Runs on the regular tables and on the small odd copy (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import duck, rows_of

MODULES = [
    "cardwatch.plans.drift",
    "cardwatch.plans.evaluation",
    "cardwatch.plans.features",
    "cardwatch.plans.labelled",
    "cardwatch.plans.models",
    "cardwatch.plans.monitoring",
    "cardwatch.plans.quality",
    "cardwatch.plans.serving",
    "cardwatch.streaming.jobs",
]


def pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, attr), id=f"{name.rsplit('.', 1)[1]}.{job.__name__}"))
    return out


@pytest.mark.parametrize("job, sql", pairs())
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    got = rows_of(job(spark, folder).collect())
    expected = rows_of(duck(folder).sql(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_bucketed_asof_join_with_narrow_hot_buckets_matches_sql(spark, request, tables):
    from cardwatch.operators import features as feat
    from cardwatch.operators.dedup import distinct_by
    from cardwatch.plans import features as feature_jobs
    from cardwatch.sources.tables import read_table

    folder = request.getfixturevalue(tables)
    txns = distinct_by(read_table(spark, folder, "transactions"), ["txn_id"]).select("txn_id", "account_id", "event_timestamp")
    joined = feat.asof_join(txns, read_table(spark, folder, "account_features"), ["account_id"], "event_timestamp",
                            strategy="buckets", target_rows=200)
    assert rows_of(joined.collect()) == rows_of(duck(folder).sql(feature_jobs.POINT_IN_TIME_JOIN_SQL).fetchall())


def test_point_in_time_join_finds_busy_accounts_before_copies_are_removed(spark, sf001, monkeypatch):
    from cardwatch.operators import features as feat
    from cardwatch.plans import features as feature_jobs

    searched, find = [], feat.hot_key_widths
    monkeypatch.setattr(feat, "ASOF_BROADCAST_ROWS", 0)
    monkeypatch.setattr(feat, "hot_key_widths", lambda rows, keys, ts, base, _: searched.append(rows) or find(rows, keys, ts, base, 200))
    joined = feature_jobs.point_in_time_join(spark, sf001)
    assert ["Aggregate" in rows._jdf.queryExecution().optimizedPlan().toString() for rows in searched] == [False]
    assert rows_of(joined.collect()) == rows_of(duck(sf001).sql(feature_jobs.POINT_IN_TIME_JOIN_SQL).fetchall())
