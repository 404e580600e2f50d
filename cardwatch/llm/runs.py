"""Stretches of words that repeat with a fixed period, such as menus, refrains and stuck generators.

A word that equals the one q places before it is a match on diagonal q. Matches on a
diagonal that follow each other add up, and a diagonal that ends after enough of them
gives a run. Diagonals are sparse: short periods are compared directly, and for a
longer period q a place only follows the nearest earlier occurrence, at least m places back,
of its next m words, with m from q / 1.5 to q. Following every occurrence of every
word would take time that grows with the square of a text that repeats one word.

The nearest occurrence is enough. Take a run with smallest period q. If at every place the
nearest one were nearer than q, the m words at each place would have a period of at most
q - m <= m / 2, the same at all places, and it would carry over from each repetition to the
next. Then q would not be the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import Spans, Words, byte_slices, mix

SHORTEST = 12


def _common(spans: Spans, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
    """How many words, at most ``most``, agree from places ``a`` and ``b`` on, or before them."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_] + 1) // 2
        x, y = a[open_], b[open_]
        same = spans.hashes(x, x + middle) == spans.hashes(y, y + middle) if forward else spans.hashes(x - middle, x) == spans.hashes(y - middle, y)
        low[open_] = np.where(same, middle, low[open_])
        high[open_] = np.where(same, high[open_], middle - 1)


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of many texts, in that order.

    ``words`` are the word hashes of all texts end to end and ``first`` says where each text
    starts (with the total at the end). A run has its smallest period, is at least twice as long and
    has at least ``shortest`` words, and neither neighbour continues it.
    """
    n, text = len(words), np.repeat(np.arange(len(first) - 1), np.diff(first))
    small = shortest // 2
    found = []
    for q in range(1, min(small, n)):
        match = np.zeros(n + 1, bool)
        match[q:n] = (words[q:] == words[:-q]) & (text[q:] == text[:-q])
        edge = np.flatnonzero(match[1:] != match[:-1]) + 1
        begin, end = edge[::2] - q, edge[1::2]
        keep = end - begin >= max(shortest, 2 * q)
        found.append(np.c_[begin, end - begin, np.full(len(begin), q)][keep])

    spans, size = Spans(words), max(small, 1)
    at = np.arange(max(0, n - size + 1))
    while len(at):
        at = at[at + size <= first[text[at] + 1]]
        if not len(at):
            break
        keys = mix(spans.hashes(at, at + size) + text[at].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        again = np.r_[False, keys[1:] == keys[:-1]]
        often = again | np.r_[again[1:], False]
        group, at = np.cumsum(~again)[often], at[often]
        if not len(at):
            break
        # Places ascend within a group, so one search finds each nearest occurrence that is far enough back.
        placed = group * (n + 1) + at
        nearest = np.maximum(np.searchsorted(placed, placed - size, side="right") - 1, 0)
        lag = at - at[nearest]
        near = np.flatnonzero((group[nearest] == group) & (lag >= size) & (lag <= size * 3 // 2))
        place, lag = at[near], lag[near]
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        opens = np.r_[True, (np.diff(place) != 1) | (np.diff(lag) != 0)][:len(place)]
        place, lag = place[opens], lag[opens]
        low, high = first[text[place]], first[text[place] + 1]
        begin = place - lag - _common(spans, place, place - lag, place - lag - low, False)
        end = place + _common(spans, place, place - lag, high - place, True)
        keep = end - begin >= np.maximum(shortest, 2 * lag)
        found.append(np.c_[begin, end - begin, lag][keep])
        # The first places of longer repeated stretches are among the places of shorter ones.
        at, size = np.sort(at), size * 3 // 2 + 1

    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the smallest period gives the same stretch again.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = text[runs[:, 0]]
    return np.c_[owner, runs[:, 0] - first[owner], runs[:, 1:]]


def _collapsed(words: Words, texts: int, runs: np.ndarray) -> list[bytes]:
    """Each text's words, joined by one space, without those that a run repeats."""
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    start = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(edge, start + runs[:, 3], 1)
    np.add.at(edge, start + runs[:, 2], -1)
    kept = np.cumsum(edge[:-1]) == 0
    data, out = words.data.tobytes(), []
    for a, b in zip(words.first[:texts].tolist(), words.first[1:].tolist(), strict=True):
        listed = data[words.begin[a]:words.end[b - 1]].split() if b > a else []
        if not kept[a:b].all():
            listed = [listed[k] for k in np.flatnonzero(kept[a:b]).tolist()]
        out.append(b" ".join(listed))
    return out


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find all periodic runs of at least ``shortest`` words of every whole text, and the text without the repetitions.

    Takes ``doc_id`` (any integer type) and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_words, runs (start, length and period in words, by start, then period) and
    collapsed, the words outside runs and the first period of each run, joined by one space. A
    word that another run repeats goes even if it lies in a first period. Words lie between ASCII
    white space. Null and empty texts have no words. Repeated rows and rows without an id are
    kept, and an empty table gives an empty result.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                words = Words(batch.column(1).slice(a, b - a))
                runs = find_runs(words.hashes, words.first, shortest)
                offsets = np.searchsorted(runs[:, 0], np.arange(b - a + 1)).astype(np.int32)
                entries = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, k])) for k in (1, 2, 3)], fields=list(kind))
                yield pa.record_batch([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(words.first).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), entries),
                    pa.array([t.decode() for t in _collapsed(words, b - a, runs)], pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
