"""A quality score for documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardwatch.llm.text import Spans, Words, byte_slices, inside_texts, mix, text_bytes, text_of
from cardwatch.llm.trees import Trees, boost

TRAINING_ROWS = 20_000
ACCEPTED = 0.3
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n", ".,;:'\"-()", "!?", "aeiou"]


def _distinct(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """How many different hashes each text has."""
    keys = np.unique(mix(hashes) >> np.uint64(24) | owner.astype(np.uint64) << np.uint64(40))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=texts)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: size, character mix, word lengths and how much of it repeats."""
    n, words = len(texts), Words(texts)
    data, offsets = text_bytes(texts)
    kind = np.full(256, len(_KINDS), np.int64)
    kind[128:] = len(_KINDS) + 1
    for k, letters in enumerate(_KINDS):
        kind[[ord(c) for c in letters]] = k
    size, width = np.diff(offsets), len(_KINDS) + 2
    mixture = np.bincount(np.repeat(np.arange(n) * width, size) + kind[data], minlength=n * width).reshape(n, width)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(n), count)
    length = (words.end - words.begin).astype(float)
    mean = np.bincount(owner, length, n) / np.maximum(count, 1)
    spread = np.sqrt(np.maximum(np.bincount(owner, length ** 2, n) / np.maximum(count, 1) - mean ** 2, 0))
    spans, columns = Spans(words.hashes), [np.log1p(size), np.log1p(count), mean, spread]
    columns += [np.bincount(owner, length > 12, n) / np.maximum(count, 1), count / (mixture[:, 4] + 1)]
    for run in (1, 3):
        at = np.flatnonzero(inside_texts(words.first, run))
        of = text_of(words.first, at)
        columns.append(_distinct(of, spans.windows(run)[at], n) / np.maximum(np.bincount(of, minlength=n), 1))
    return np.column_stack([*columns, mixture / np.maximum(size, 1)[:, None]])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in byte_slices(batch.column(1)):
            found = statistics(batch.column(1).slice(a, b - a))
            yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(found.tolist(), pa.list_(pa.float64()))], ["label", "statistics"])


def train(labelled: DataFrame, most: int = TRAINING_ROWS) -> Trees:
    """Fit on rows of (doc_id, text, label), at most ``most`` of them, taken in the order of a hash of doc_id.

    Without any labelled row nothing is known, and the model gives every text 0.5.
    """
    some = labelled.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = some.select(F.col("label").cast("double").alias("label"), "text").mapInArrow(_rows, "label double, statistics array<double>").collect()
    if not rows:
        return Trees(np.empty((0, 1), np.int64), np.empty((0, 1)), np.empty((0, 2)), 0.0)
    return boost(np.array([r.statistics for r in rows]), np.array([r.label for r in rows]))


def score(docs: DataFrame, model: Trees, name: str = "score") -> DataFrame:
    """Add the column ``name``, the probability that a text is good; every text has one, null counting as empty.

    Other columns and repeated rows are kept; a column that already has the name is an error.
    """
    if name in docs.columns:
        raise ValueError(f"the documents already have a column {name!r}")
    columns, place = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(place)):
                part = batch.slice(a, b - a)
                chance = model.probability(statistics(part.column(place)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance)], [*columns, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Trees:
    """Train on the labels of all documents that are not held out.

    The chosen labels number at most ``most``, so they are sent to the documents, not the texts to them.
    """
    chosen = labels.where("quality is not null and doc_id is not null").where(~held_out())
    chosen = chosen.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), most)
