"""Removal of long passages that an earlier document already holds, by recompression.

Every text is parsed the same way wherever a passage stands: runs of one word
get a name, then neighbouring names are joined into pairs by a coin that
depends on the names alone. Equal passages therefore share the symbols in
their interior. Each window of words is represented by one such symbol, so the
shuffle carries a symbol per several words instead of a hash per word. Windows
whose symbol stands in one document only cannot be repeated and are dropped
there; the others are verified window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import written
from cardwatch.llm.text import Spans, Words, byte_slices, inside_texts, mix, text_of

WINDOW = 13
PAIR_ROUNDS = 2
_STEP = 0x9FB21C651E98DF25


def recompress(hashes: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Name runs, then pairs, and return the word range that decides each symbol.

    Whoever sees the words ``begin`` to ``end`` of a range finds the same symbol
    there, whatever stands around them. A range that would need words beyond the
    input starts at -1 or ends after the last word.
    """
    n = len(hashes)
    opens = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if n else np.empty(0, np.int64)
    lengths = np.diff(opens, append=n)
    names = mix(hashes[opens] + lengths.astype(np.uint64) * np.uint64(_STEP))
    begin, end = opens - 1, opens + lengths + 1
    for k in range(rounds):
        if len(names) < 2:
            break
        right = (mix(names + np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        joins = np.r_[~right[:-1] & right[1:], False]
        joined = np.r_[False, joins[:-1]]
        # A symbol left alone owes that to its neighbour on the side where it could have joined.
        end = np.where(~right, np.r_[end[1:], n + 1], end)
        begin = np.where(right & ~joined, np.r_[-1, begin[:-1]], begin)
        names = np.where(joins, mix(names * np.uint64(_STEP) + np.r_[names[1:], names[:1]]), names)[~joined]
        begin, end = begin[~joined], end[~joined]
    return begin, end


def window_symbols(hashes: np.ndarray, size: int) -> np.ndarray:
    """One symbol per window of ``size`` words, a function of the window's words alone.

    It is the smallest name among the symbols that the window decides by itself;
    a window that decides none is named as a whole.
    """
    spans = Spans(hashes)
    windows = spans.windows(size)
    if not len(windows):
        return windows
    begin, end = recompress(hashes)
    usable = (begin >= 0) & (end <= len(hashes)) & (end - begin <= size)
    begin, end = begin[usable], end[usable]
    names = spans.hashes(begin, end)
    # Both ends ascend, so a running count says which symbols each window holds.
    low = np.r_[0, np.cumsum(np.bincount(begin, minlength=len(hashes)))][:len(windows)]
    high = np.cumsum(np.bincount(end, minlength=len(hashes) + 1))[size:]
    found = high > low
    out = windows.copy()
    smallest, width, span = names, 1, np.where(found, high - low, 0)
    while width <= size:
        here = np.flatnonzero((span >= width) & (span < 2 * width))
        out[here] = np.minimum(smallest[low[here]], smallest[high[here] - width])
        smallest = np.minimum(smallest, np.r_[smallest[width:], smallest[len(smallest) - width:]]) if len(smallest) > width else smallest
        width *= 2
    return out


def _symbols(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in byte_slices(batch.column(1)):
                words = Words(batch.column(1).slice(a, b - a))
                at = np.flatnonzero(inside_texts(words.first, size))
                symbols = window_symbols(words.hashes, size)[at]
                owner = text_of(words.first, at) + a
                fresh = np.r_[True, (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])][:len(at)]
                yield pa.record_batch([symbols[fresh].view(np.int64), ids[owner[fresh]]], ["symbol", "doc_id"])
    return run


def _listed(column: pa.Array, owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value stands in the list of its owner's row."""
    out = np.zeros(len(values), bool)
    cuts = np.searchsorted(owner, np.arange(len(column) + 1))
    for i in np.flatnonzero((np.diff(cuts) > 0) & column.is_valid().to_numpy(zero_copy_only=False)).tolist():
        listed = column[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
        out[cuts[i]:cuts[i + 1]] = np.isin(values[cuts[i]:cuts[i + 1]], listed)
    return out


def _suspects(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in byte_slices(batch.column(1)):
                words = Words(batch.column(1).slice(a, b - a))
                at = np.flatnonzero(inside_texts(words.first, size))
                owner = text_of(words.first, at)
                hit = _listed(batch.column(2).slice(a, b - a), owner, window_symbols(words.hashes, size)[at])
                windows = Spans(words.hashes).windows(size)[at[hit]].view(np.int64)
                yield pa.record_batch([windows, ids[owner[hit] + a]], ["passage", "doc_id"])
    return run


def _remove(size: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                words = Words(part.column(1))
                at = np.flatnonzero(inside_texts(words.first, size))
                owner = text_of(words.first, at)
                hit = _listed(part.column(2), owner, Spans(words.hashes).windows(size)[at])
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                edge[at[hit]] += 1
                edge[at[hit] + size] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                copies = part.column(3).to_numpy(zero_copy_only=False)
                counts, removed, kept = [], [], []
                for i, text in enumerate(part.column(1)):
                    lo, hi = words.first[i], words.first[i + 1]
                    mask = gone[lo:hi]
                    if copies[i] and hi - lo >= size:
                        mask = np.ones(hi - lo, bool)
                    listed = (text.as_py() or "").encode().split()
                    if mask.any():
                        listed = [listed[k] for k in np.flatnonzero(~mask).tolist()]
                    counts.append(int(hi - lo))
                    removed.append(int(mask.sum()))
                    kept.append(b" ".join(listed))
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                           pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if with_text:
                    columns.append(pa.array([k.decode() for k in kept], pa.string()))
                    names.append("kept")
                yield pa.record_batch(columns, names)
    return run


def remove_repeats(docs: DataFrame, size: int = WINDOW, with_text: bool = False) -> DataFrame:
    """Remove every word inside a window of ``size`` words that also stands in a document with a smaller id.

    Takes ``doc_id`` (any integer type) and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, n_words, n_removed, kept_sha256 and,
    with ``with_text``, the kept words joined by one space. A null or empty text
    has no words. A row without an id is returned whole and counts as no one's
    earlier copy. Rows that repeat an id are judged against other ids only.

    Only whole texts that equal an earlier one skip the search: all their windows
    are repeated, and the earlier text stands for them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null and text is not null").select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("name"))
    # An id that is repeated with different texts is no copy as a whole.
    named = named.groupBy("doc_id").agg(F.min("name").alias("name"), F.max("name").alias("other")).where("name = other").select("doc_id", "name")
    earliest = named.groupBy("name").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    copies = written(named.join(earliest, "name").where("doc_id > earliest").select("doc_id"), "copies")
    originals = docs.where("doc_id is not null and text is not null").join(copies, "doc_id", "left_anti")

    symbols = originals.mapInArrow(_symbols(size), "symbol long, doc_id long")
    shared = symbols.groupBy("symbol").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("symbol")
    by_doc = written(symbols.join(shared, "symbol").groupBy("doc_id").agg(F.collect_set("symbol").alias("symbols")), "symbols")

    suspects = originals.join(by_doc, "doc_id").select("doc_id", "text", "symbols").mapInArrow(_suspects(size), "passage long, doc_id long")
    first = suspects.groupBy("passage").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("passage", "a")
    repeated = suspects.join(first, "passage").where("doc_id > a").groupBy("doc_id").agg(F.collect_set("passage").alias("passages"))
    marked = written(repeated.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True), "repeats")
    marked = marked.groupBy("doc_id").agg(F.first("passages", ignorenulls=True).alias("passages"), F.max("copy").alias("copy"))

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    return docs.join(marked, "doc_id", "left").select("doc_id", "text", "passages", F.coalesce("copy", F.lit(False)).alias("copy")).mapInArrow(
        _remove(size, with_text), schema)
