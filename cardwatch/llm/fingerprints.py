"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives modular prefix arrays from which the hash of any span
follows by a subtraction and a product. The fingerprint keeps a few spans chosen
by their hashes, so texts that share passages share parts of their fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import mix

SPAN, SLOTS = 24, 64
#: Texts of fewer characters also get a sketch of shorter spans.
SHORT_TEXT, SHORT_SPAN = 400, 4
_PRIME = (1 << 31) - 1
_BASES = 1_000_003, 777_767_777
_POWERS: dict[int, np.ndarray] = {}
_EMPTY = 0xFFFF


def _reduced(x: np.ndarray) -> np.ndarray:
    """Values below 2**62 modulo the Mersenne prime 2**31 - 1."""
    for _ in range(2):
        x = (x & np.uint64(_PRIME)) + (x >> np.uint64(31))
    return np.where(x == _PRIME, np.uint64(0), x)


def _powers(base: int, count: int) -> np.ndarray:
    known = _POWERS.get(base, np.ones(1, np.uint64))
    while len(known) <= count:
        known = np.r_[known, _reduced(known * np.uint64(pow(base, len(known), _PRIME)))]
    _POWERS[base] = known
    return known


class Prefixes:
    """The prefix arrays of one text under two bases."""

    def __init__(self, codes: np.ndarray):
        self.size, self.sums, self.back = len(codes), [], []
        for base in _BASES:
            terms = _reduced((codes.astype(np.uint64) + np.uint64(1)) * _powers(base, self.size)[:self.size])
            self.sums.append(_reduced(np.r_[np.uint64(0), np.cumsum(terms)]))
            self.back.append(_powers(pow(base, -1, _PRIME), self.size))

    def spans(self, begin, end) -> np.ndarray:
        """The 62-bit hash of each span; equal spans have equal hashes wherever they stand."""
        a, b = (_reduced((s[end] + np.uint64(_PRIME) - s[begin]) * back[begin]) for s, back in zip(self.sums, self.back, strict=True))
        return a << np.uint64(31) | b


def common_extension(a: Prefixes, b: Prefixes, i: int = 0, j: int = 0) -> int:
    """How far the texts agree from positions ``i`` and ``j`` on, by binary search over span hashes."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.spans(np.array([i]), np.array([i + middle]))[0] == b.spans(np.array([j]), np.array([j + middle]))[0]:
            low = middle
        else:
            high = middle - 1
    return low


def _smallest(text: Prefixes, span: int) -> np.ndarray:
    width = min(span, text.size)
    begin = np.arange(text.size - width + 1 if width else 0)
    hashes = mix(text.spans(begin, begin + width)) | np.uint64(1)
    smallest = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(smallest, (hashes >> np.uint64(1)) % np.uint64(SLOTS), hashes)
    return np.where(smallest == np.iinfo(np.uint64).max, _EMPTY, (smallest >> np.uint64(8)) % np.uint64(_EMPTY)).astype(np.uint16)


def sketch(text: Prefixes) -> np.ndarray:
    """Per slot the low bits of the smallest span hash that falls into it; short texts have a second row for short spans."""
    spans = (SPAN, SHORT_SPAN) if text.size < SHORT_TEXT else (SPAN,)
    return np.stack([_smallest(text, span) for span in spans])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of spans that two sketched texts have in common, 0 to 1, by the shortest spans that both have."""
    row = min(len(a), len(b)) - 1
    a, b = a[row], b[row]
    used = (a != _EMPTY) | (b != _EMPTY)
    if not used.any():
        return 1.0
    jaccard = float((a[used] == b[used]).mean())
    return 2 * jaccard / (1 + jaccard)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _fingerprint(text: Prefixes, drawn: np.ndarray) -> str:
    whole = int(text.spans(np.array([0]), np.array([text.size]))[0])
    return f"{text.size:x}-{whole:016x}-" + drawn.astype(">u2").tobytes().hex()


def _placed(edges: list[int], first: int | None):
    """Add each row's range of ids; a range's first row also closes the range before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.array(edges, np.int64)
        for batch in batches:
            place = batch.column(1).to_numpy(zero_copy_only=False)
            part = np.searchsorted(cuts, place, side="right")
            closes = np.flatnonzero(np.isin(place, cuts) | (place == first))
            rows = np.r_[np.arange(len(place)), closes]
            parts = np.r_[part, np.where(place[closes] == first, len(cuts), part[closes] - 1)].astype(np.int32)
            yield pa.record_batch([*batch.take(pa.array(rows)).columns, pa.array(parts), pa.array(np.arange(len(rows)) >= len(place))],
                                  ["doc_id", "place", "text", "part", "closes"])
    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, names = None, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_until"]
    for batch in batches:
        out = []
        for doc_id, text, part, closes in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
            if closes and held is None:
                continue
            text = text.as_py() or ""
            codes = _codes(text)
            prefixes = Prefixes(codes)
            drawn = sketch(prefixes)
            if held is not None:
                own_id, own_text, own_codes, own, own_drawn = held
                half = own.size // 2
                edited = Prefixes(np.r_[own_codes[:own.size - half], codes[:half]])
                edited_drawn = sketch(edited)
                digest = hashlib.sha256((own_text[:own.size - half] + text[:half]).encode()).hexdigest()
                out.append((own_id, own.size, digest, _fingerprint(own, own_drawn), _fingerprint(edited, edited_drawn),
                            likeness(own_drawn, edited_drawn), likeness(own_drawn, drawn), common_extension(own, edited)))
            held = None if closes else (doc_id, text, codes, prefixes, drawn)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [()] * 8, types, strict=True)], names)


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each whole text and its edited form, whose second half comes from the next document.

    Takes ``doc_id`` (any integer type) and ``text``; other columns are ignored. Documents
    follow each other by ascending id, the first after the last; rows that repeat an id
    follow by text, and rows without an id come first. A null text counts as empty, and
    two empty texts are alike. Returns one row per input row: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    same_until, the length of the common beginning of the text and its edited form.

    Ids are cut into ``parts`` ranges (default: the shuffle partitions), each read in
    order by one task that holds two texts at a time.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = -(1 << 63)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("place"), "text")
    shares = F.array(*[F.lit(k / parts) for k in range(1, parts)] or [F.lit(0.5)])
    found = rows.agg(F.min("place").alias("first"), F.percentile_approx("place", shares, 100 * parts).alias("edges")).first()
    edges = sorted(set(found.edges or []) - {found.first})
    placed = rows.mapInArrow(_placed(edges, found.first), "doc_id long, place long, text string, part int, closes boolean")
    ordered = placed.repartition(parts, "part").sortWithinPartitions("part", "closes", "place", "text")
    return ordered.mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                         "near_edited double, near_next double, same_until long")
