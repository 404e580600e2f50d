"""Distributed order statistics against brute force."""

from __future__ import annotations

import random


from cardwatch.operators.labelled import seeded_shuffle
from cardwatch.operators.ordering import (
    global_positions, kth_smallest, positions_by_weight, range_numbers, running_totals, values_at,
)


def test_kth_smallest_narrows_to_the_exact_row(spark):
    rnd = random.Random(1)
    rows = list({(rnd.randrange(-10**15, 10**15), rnd.randrange(50)) for _ in range(20000)})
    rows += [(123, i) for i in range(5000)]  # one hot value
    df = spark.createDataFrame(rows, "t LONG, k LONG").repartition(7)
    ordered = sorted(rows)
    for k in (1, 777, 10000, len(rows)):
        assert kth_smallest(df, ["t", "k"], k, buckets=64, local_rows=500) == ordered[k - 1]


import pytest


@pytest.mark.parametrize("bucket_rows, most_buckets", [(190, 1024), (190, 4), (10**9, 1024)])
def test_running_totals_match_cumulative_sums(spark, bucket_rows, most_buckets):
    rnd = random.Random(2)
    rows = [(p, v, rnd.randrange(5)) for p in ("a", "b") for v in rnd.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "p STRING, v LONG, w LONG")
    got = {(r.p, r.v): r.w_cum for r in running_totals(df, ["p"], "v", ["w"], bucket_rows=bucket_rows, most_buckets=most_buckets).collect()}
    for p in ("a", "b"):
        acc = 0
        for _, v, w in sorted(x for x in rows if x[0] == p):
            acc += w
            assert got[(p, v)] == acc


def test_positions_by_weight_expand_heavy_rows_in_chunks(spark):
    rows = [(1, 5), (2, 1), (3, 23), (4, 2)]
    df = spark.createDataFrame(rows, "o LONG, n LONG")
    out = sorted((r.position, r.o) for r in positions_by_weight(df, "o", "n", chunk=4).collect())
    expected = [(i, o) for i, o in enumerate(o for o, n in sorted(rows) for _ in range(n))]
    assert out == expected


def test_seeded_shuffle_is_a_stable_permutation(spark):
    rows = [(i % 40, f"x{i % 7}", None if i % 11 == 0 else float(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "a INT, b STRING, c DOUBLE")
    one = sorted(tuple(r) for r in seeded_shuffle(df.repartition(1), 42).collect())
    many = sorted(tuple(r) for r in seeded_shuffle(df.repartition(9), 42).collect())
    other = sorted(tuple(r) for r in seeded_shuffle(df, 43).collect())
    assert one == many
    assert [r[0] for r in one] == list(range(len(rows)))
    assert sorted(map(repr, (r[1:] for r in one))) == sorted(map(repr, rows))
    assert sum(a != b for a, b in zip(one, other)) > 100


def test_global_positions_follow_any_sort_key(spark):
    rows = [(f"w{i * 7919 % 5000}", i % 3) for i in range(5000)] + [(None, 1), ("", 2)]
    df = spark.createDataFrame(rows, "word STRING, n INT").repartition(9)
    numbered = sorted(tuple(r) for r in global_positions(df, ["word", "n"]).collect())
    wanted = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert numbered == [(i, *r) for i, r in enumerate(wanted)]
    assert global_positions(df.limit(0), ["word"]).count() == 0


def test_values_at_many_places_are_exact(spark):
    rnd = random.Random(3)
    values = [rnd.lognormvariate(3, 2) for _ in range(5000)] + [7.5] * 3000 + [-1.0, 0.0, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE").repartition(5)
    places = [1, 2, 4000, 4001, 17, len(values)]
    ordered = sorted(values)
    for cuts in (2, 64):
        assert values_at(df, "v", places, cuts) == [ordered[k - 1] for k in places]
    with pytest.raises(ValueError):
        values_at(df, "v", [len(values) + 1])


def test_range_numbers_count_the_edges_below_a_value(spark):
    df = spark.createDataFrame([(v, v) for v in (-5.0, 1.0, 1.5, 2.0, 2.1, 9.0)], "a DOUBLE, b DOUBLE")
    got = range_numbers(df, {"a": [1.0, 2.0], "b": []}).select("a", "a_range", "b_range").collect()
    assert [tuple(r) for r in got] == [(-5.0, 0, 0), (1.0, 0, 0), (1.5, 1, 0), (2.0, 1, 0), (2.1, 2, 0), (9.0, 2, 0)]
