"""Recent activity per account: right for busy and quiet accounts, and each event is sent once."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from cardwatch.operators.features import ACTIVITY_WINDOWS, recent_activity

START = datetime(2025, 3, 3)


def events(spark, n=400):
    draw = random.Random(5)
    rows = []
    for i in range(n):
        at = START + timedelta(seconds=draw.randrange(0, 12 * 86_400, 1_800))
        late = draw.choice([0, 0, 60, 7_200, 3 * 86_400, 9 * 86_400])
        # Account 1 is busy; the others have few events each.
        rows.append((i, 1 if i % 2 else i % 14, at, at + timedelta(seconds=late), draw.choice([None, float("nan"), -5.25, 0.1, 20.0])))
    return rows, spark.createDataFrame(rows, "txn_id LONG, account_id LONG, event_timestamp TIMESTAMP, ingested_at TIMESTAMP, amount DOUBLE")


@pytest.mark.parametrize("target_rows", [10**6, 50])
def test_activity_matches_pairs_of_events(spark, target_rows):
    rows, table = events(spark)
    got = {r.txn_id: r for r in recent_activity(table, "account_id", "txn_id", target_rows=target_rows).collect()}
    assert len(got) == len(rows)
    for i, account, at, _, _ in rows:
        for name, seconds in ACTIVITY_WINDOWS.items():
            inside = [a for j, b, t, known, a in rows if j != i and b == account and at - timedelta(seconds=seconds) <= t <= at and known <= at]
            assert got[i][f"tx_{name}"] == len(inside)
            assert got[i][f"amount_{name}"] == pytest.approx(sum(a for a in inside if a is not None and a == a))


def test_events_are_sent_to_their_account_before_they_are_expanded(spark):
    plan = recent_activity(events(spark)[1], "account_id", "txn_id")._jdf.queryExecution().executedPlan().toString()
    # A plan lists the last step first.
    assert "Generate" in plan and plan.rindex("Generate") < plan.index("Exchange")
