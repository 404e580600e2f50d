"""Shared lines against a plain count of every line."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cardwatch.llm.lines import drop_shared_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key_of(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def expected(rows: list[tuple], most: int, shortest: int) -> list[tuple]:
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else []:
            holders[key_of(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: i is not None and len(k) >= shortest and len(holders[k]) > most and max(holders[k]) != i
        kept = [line for line in lines if not gone(key_of(line))]
        out.append((i or 0, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize(("most", "shortest"), [(2, 20), (1, 1), (0, 5)])
def test_shared_lines_go_from_all_but_the_last_document(spark, most, shortest):
    draw = random.Random(most)
    shared = ["All rights reserved by their owners.", "  all RIGHTS reserved by their owners.\t", "Éa line with an accent at its start", "éa line with an accent at its start",
              "short", "", " ", "nineteen characters", " a line after a no-break space", "every word of this line is the same same same"]
    rows = [(i, "\n".join(draw.choice(shared) if draw.random() < 0.7 else f"own line {i} {k} of this text" for k in range(draw.randint(1, 9)))) for i in range(60)]
    # Two texts under one id, a repeated row, rows without an id, one very common line.
    rows += [(3, "\n".join(shared)), (5, rows[5][1]), (None, "\n".join(shared)), (None, None), (70, None), (71, ""), (72, "\n\n"), (73, "x\r\n" * 5)]
    rows += [(100 + i, f"{shared[0]}\nbody {i}") for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in rows], "doc_id long, text string, kept string, lines array<int>")
    got = sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept) for r in drop_shared_lines(docs, most, shortest).collect())
    assert got == expected(rows, most, shortest)
    assert drop_shared_lines(docs.limit(0), most, shortest).count() == 0


def test_no_python_runs_on_the_way(spark):
    docs = spark.createDataFrame([(1, "a line")], "doc_id long, text string")
    plan = drop_shared_lines(docs)._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan
