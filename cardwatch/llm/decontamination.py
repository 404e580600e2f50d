"""Benchmark questions in documents, found even when their numbers or names were changed.

Texts become templates: case and punctuation go, and numbers, units after numbers and
names inside sentences turn into typed placeholders. Windows of template words that
documents share with benchmark items are joined by hash. A match counts only if the
values behind the placeholders repeat in the same pattern on both sides. Windows of the
plain words are joined as well, so a copy is found whatever its case and however many
names and numbers it holds.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import written
from cardwatch.llm.text import Spans, Words, byte_slices, inside_texts, text_bytes, text_of

WINDOW = 10
SHORTEST = 5
LEAKED_SHARE = 0.2
SMALL_BENCHMARK = 200_000
_UNITS = "% km m cm mm mi ft in kg g mg lb oz l ml s sec min h hr hours minutes seconds days weeks months years mph kmh euro euros dollars usd eur gb mb kb"
_FILTER_BITS = 22
_NUMBER, _NAME, _UNIT = (np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64)) for k in (1, 2, 3))
_MARKS = [ord(c) for c in ".,'"]
_PUNCTUATION = [ord(c) for c in string.punctuation if c != "%"]


def _plain(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin letters and turn punctuation and currency signs into spaces, byte for byte.

    Decimal and thousands marks stay, so that 1,200.50 is one word. ``offsets`` are the ends of the texts in ``data``.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[_PUNCTUATION] = 32
    out = table[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    out[after[(data[after] >= 0x80) & (data[after] <= 0x9E)]] += 32
    digit, mark, starts = (data >= 48) & (data <= 57), np.isin(data, _MARKS), np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    marks = np.flatnonzero(digit[:-2] & mark[1:-1] & digit[2:] & ~starts[1:-2] & ~starts[2:-1]) + 1
    out[marks] = data[marks]
    # The signs from ¢ to ¥ have two bytes, those from U+20A0 to U+20BF three.
    two = np.flatnonzero((data[:-1] == 0xC2) & (data[1:] >= 0xA2) & (data[1:] <= 0xA5))
    three = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x82) & (data[2:] >= 0xA0))
    for at in (two, two + 1, three, three + 1, three + 2):
        out[at] = 32
    return out


def _word_hashes(words: str) -> np.ndarray:
    return np.sort(Words(pa.array([words])).hashes)


class Templates:
    """The template words of a batch of texts, and the values behind placeholders."""

    def __init__(self, texts: pa.Array, units: np.ndarray):
        data, offsets = text_bytes(texts)
        words = Words(texts, lambda bytes_: _plain(bytes_, offsets))
        begin, self.first, self.values = words.begin, words.first, words.hashes
        self.words = self.values.copy()
        self.slots = np.zeros(len(begin), bool)
        if not len(begin):
            return
        lead, second = data[begin], data[np.minimum(begin + 1, len(data) - 1)]
        number = (lead >= 48) & (lead <= 57)
        ends = np.cumsum(np.isin(data, [10, 33, 46, 63]))
        opens = np.r_[True, ends[begin[1:]] > ends[words.end[:-1] - 1]]
        opens[self.first[:-1][self.first[:-1] < len(begin)]] = True
        name = ~opens & ((lead >= 65) & (lead <= 90) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        at = np.flatnonzero(np.r_[False, number[:-1]] & ~number)
        unit = np.zeros(len(begin), bool)
        unit[at] = np.isin(self.values[at], units)
        for mask, placeholder in ((name, _NAME), (number, _NUMBER), (unit, _UNIT)):
            self.words[mask] = placeholder
            self.slots |= mask


def _windows(sizes: list[int], wanted: np.ndarray | None):
    """Rows (id, window, slots, plain, size, template) of all windows of a benchmark, or of the wanted ones of documents.

    Every window comes once with its plain words. If it has placeholders, but no more than literal
    words, it comes again as a template. ``template`` tells whether a template can match the window.
    """
    units = _word_hashes(_UNITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                found = Templates(batch.column(1).slice(a, b - a), units)
                filled, counts = np.r_[0, np.cumsum(found.slots)], np.diff(found.first)
                plain, templates = Spans(found.values), Spans(found.words)
                for size in sizes:
                    literal, inside = plain.windows(size), inside_texts(found.first, size)
                    slots = filled[size:size + len(literal)] - filled[:len(literal)]
                    fits = (2 * slots <= size) & (size >= SHORTEST)
                    for hashes, some in ((literal, inside), (templates.windows(size), inside & fits & (slots > 0))):
                        if wanted is not None:
                            at = np.flatnonzero(wanted[hashes >> np.uint64(64 - _FILTER_BITS)])
                            at = at[some[at]]
                        else:
                            at = np.flatnonzero(some)
                            at = at[(size == WINDOW) | (counts[text_of(found.first, at)] == size)]
                        owner = text_of(found.first, at)
                        if hashes is literal:
                            values = [[]] * len(at)
                            if wanted is not None:
                                once = np.unique(np.c_[owner.astype(np.uint64), hashes[at]], axis=0, return_index=True)[1]
                                at, owner, values = at[once], owner[once], values[:len(once)]
                        else:
                            values = [found.values[i:i + size][found.slots[i:i + size]].view(np.int64) for i in at.tolist()]
                        yield pa.record_batch([
                            batch.column(0).take(pa.array(owner + a)), pa.array(hashes[at].view(np.int64)), pa.array(values, pa.list_(pa.int64())),
                            pa.array(literal[at].view(np.int64)), pa.array(np.full(len(at), size)), pa.array(fits[at])],
                            ["id", "window", "slots", "plain", "size", "template"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = LEAKED_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``share`` of the windows.

    Takes documents (doc_id, text) and items (item_id, text); other columns are ignored. Returns
    doc_id, item_id, matched windows and their share of the item: of all its windows, or of those that
    also match with other numbers and names if that share is larger. A window has 10 words; a shorter
    item is one window of its own length, and below 5 words only its plain words match. An item without
    words is never found. Rows without an id are left out, and repeated rows count once.
    """
    schema = "id long, window long, slots array<long>, plain long, size long, template boolean"
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    asked = items.mapInArrow(_windows(list(range(1, WINDOW + 1)), None), schema).withColumnRenamed("id", "item_id")
    asked = written(asked.dropDuplicates(["item_id", "window", "slots", "plain"]), "benchmark")
    sizes = sorted(row["size"] for row in asked.select("size").distinct().collect())
    # The filter has a fixed size, so that a larger benchmark only lets more windows through to the join.
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    bits = asked.select(F.shiftrightunsigned("window", 64 - _FILTER_BITS).alias("bit")).distinct().toPandas()["bit"]
    wanted[bits.to_numpy(np.int64)] = True
    given = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_windows(sizes, wanted), schema)
    given = given.select(F.col("id").alias("doc_id"), "window", F.col("slots").alias("given"))
    pattern = lambda slots: F.transform(slots, lambda x: F.array_position(F.col(slots), x))
    right = F.broadcast(asked) if asked.count() <= SMALL_BENCHMARK else asked
    matches = given.join(right, "window").where(pattern("given") == pattern("slots"))
    count = lambda name: [F.count_distinct("plain").alias(name), F.count_distinct(F.when(F.col("template"), F.col("plain"))).alias(f"{name}_templates")]
    found = matches.groupBy("doc_id", "item_id").agg(*count("matched"))
    whole = asked.groupBy("item_id").agg(*count("windows"))
    part = F.greatest(F.col("matched") / F.col("windows"), F.try_divide("matched_templates", "windows_templates"))
    return found.join(whole, "item_id").withColumn("share", part).where(F.col("share") >= share).select("doc_id", "item_id", "matched", "share")
