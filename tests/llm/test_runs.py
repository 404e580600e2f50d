"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cardwatch.llm import runs
from cardwatch.llm.queries import run_digests
from cardwatch.llm.text import mix


def every_run(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - begin + period >= max(shortest, 2 * period) and i > begin:
                found.setdefault((begin - period, i - begin + period), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw: random.Random) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 8])) for _ in range(draw.choice([0, 1, 12, 40, 150]))]
    for _ in range(draw.randint(0, 4) if len(words) > 3 else 0):
        start, period = draw.randrange(len(words)), draw.randint(1, len(words) // 3 + 1)
        for i in range(start + period, min(len(words), start + int(period * draw.uniform(1.5, 5)))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("shortest", [4, 12, 19])
def test_runs_equal_a_search_of_every_period(shortest):
    draw = random.Random(shortest)
    for _ in range(150):
        texts = [repetitive(draw) for _ in range(3)]
        first = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
        words = mix(np.array([x + 1 for t in texts for x in t], np.uint64))
        expected = [(i, *run) for i, t in enumerate(texts) for run in every_run(t, shortest)]
        assert [tuple(r) for r in runs.find_runs(words, first, shortest).tolist()] == expected


def test_nested_repetitions_up_to_long_periods():
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    for words in (b, ([1] * 20 + [2]) * 20, (([1, 2] * 7 + [3]) * 5 + [4]) * 4):
        found = runs.find_runs(mix(np.array(words, np.uint64) + np.uint64(1)), np.array([0, len(words)]))
        assert [tuple(r[1:]) for r in found.tolist()] == every_run(words, 12)


def test_a_long_text_of_one_word_is_one_run():
    found = runs.find_runs(np.full(200_000, 7, np.uint64), np.array([0, 200_000]))
    assert found.tolist() == [[0, 0, 200_000, 1]]


def test_runs_of_odd_rows(spark):
    loop = "one two three " * 6
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, loop), (4, loop), (None, f"before {loop}after"), (5, "a " * 11), (6, "\x1c a b " * 12)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id int, text string, runs int, collapsed string")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect()))
    assert got == [
        (0, 20, [(1, 18, 3)], "before one two three after"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
        (4, 18, [(0, 18, 3)], "one two three"), (4, 18, [(0, 18, 3)], "one two three"), (5, 11, [], " ".join("a" * 11)), (6, 24, [(0, 24, 2)], "\x1c a b")]
    assert runs.periodic_runs(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in run_digests(docs).collect()}
    assert (report[1].n_runs, report[1].start, report[1].exponent_milli) == (0, None, None) and report[4].exponent_milli == 6000
