"""Words of many texts as flat numpy arrays, read straight from Arrow buffers.

A word is a maximal run of bytes other than the ASCII white space characters
(space and 0x09 to 0x0D), unchanged. Every text of a batch is hashed at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_LONG_WORD = 256
_ODD = 0xD6E8FEB86659FD93
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text gets a range of its own."""
    sizes = np.diff(text_bytes(texts)[1])
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and held + n > most:
            yield start, i
            start, held = i, 0
        held += n
    if len(texts) > start:
        yield start, len(texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and each text's offset in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    bytes_ = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return bytes_[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a batch of texts.

    ``hashes`` has one 64-bit hash per word in order, ``first`` the index of each
    text's first word (with the total at the end), ``begin`` and ``end`` each
    word's byte range in ``data``.
    """

    _SPACE = np.zeros(256, bool)
    _SPACE[_SPACES] = True

    def __init__(self, texts: pa.Array, rewrite=None):
        """``rewrite`` may change the bytes first, one for one."""
        self.data, offsets = text_bytes(texts)
        if rewrite is not None:
            self.data = rewrite(self.data)
        data, n = self.data, len(self.data)
        solid = ~self._SPACE[data]
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        inner = offsets[(offsets > 0) & (offsets < n)]
        opens[inner] = solid[inner]
        self.begin = np.flatnonzero(opens)
        closes = solid.copy()
        closes[:-1] &= ~solid[1:]
        closes[inner - 1] = solid[inner - 1]
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.begin, offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Fold each word's bytes into 64 bits, eight at a time; very long words go through a digest."""
        padded = np.r_[self.data, np.zeros(8, np.uint8)]
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, 0, (1,))
        length = self.end - self.begin
        out = length.astype(np.uint64) * np.uint64(_ODD)
        at, left, rows = self.begin, length, slice(None)
        for _ in range(_LONG_WORD // 8):
            x = (out[rows] ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)])) * np.uint64(_ODD)
            out[rows] = x ^ (x >> np.uint64(32))
            more = np.flatnonzero(left > 8)
            if not len(more):
                break
            rows = more if isinstance(rows, slice) else rows[more]
            at, left = at[more] + 8, left[more] - 8
        for i in np.flatnonzero(length > _LONG_WORD).tolist():
            digest = hashlib.blake2b(self.data[self.begin[i]:self.end[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return mix(out)


_STEP = 0x9FB21C651E98DF25
_POWERS: dict[int, np.ndarray] = {}


def _powers(step: int, count: int) -> np.ndarray:
    """``step`` to the powers 0 to ``count``, modulo 2**64, kept for the next batch of the task."""
    known = _POWERS.get(step)
    if known is None or len(known) <= count:
        size = max(1 << 20, 2 * count)
        known = _POWERS[step] = np.cumprod(np.r_[np.uint64(1), np.full(size, step, np.uint64)])
    return known[:count + 1]


class Spans:
    """Hashes of any span of a sequence of 64-bit values, each answered from prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_STEP, len(values))[:-1], out=self.sums[1:])
        self.back = _powers(pow(_STEP, -1, 1 << 64), len(values))

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin])

    def windows(self, size: int) -> np.ndarray:
        """A hash of every run of ``size`` consecutive values (fewer values: none)."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:size + count] - self.sums[:count]) * self.back[:count])


def inside_texts(first: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` consecutive words of a batch lie within one text, by first word."""
    count = max(0, int(first[-1]) - size + 1)
    inside = np.ones(count + size, bool)
    for back in range(1, size):
        inside[np.maximum(first[1:] - back, 0)] = False
    return inside[:count]


def text_of(first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The index of the text that each word number belongs to."""
    return np.searchsorted(first, words, side="right") - 1
