"""Token counts of the sections of documents, from one encoding of each whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.bpe import KEPT_PIECES, Codec
from cardwatch.llm.text import byte_slices

RULES = "start", "end", "share"


def tokens_before(ends: np.ndarray, at: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens of a text count as lying before each position, given where the tokens end."""
    begins = np.r_[0, ends[:-1]][:len(ends)]
    # A token without a character of its own finishes the one before and starts where that does.
    begins = np.where(begins == ends, ends - 1, begins)
    if rule == "start":
        return np.searchsorted(begins, at, side="left").astype(float)
    if rule == "end":
        return np.searchsorted(ends, at, side="right").astype(float)
    # Tokens without a character of their own count where the character they finish ends.
    bounds = np.unique(np.r_[0, ends])
    reached = np.searchsorted(np.r_[0, ends], bounds, side="right") - 1
    return np.interp(at, bounds, reached.astype(float))


def _lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each line with its line break; an empty text has none."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10) + 1
    ends = ends if len(ends) and ends[-1] == len(text) or not text else np.r_[ends, len(text)]
    return np.r_[0, ends[:-1]][:len(ends)].astype(np.int64), ends.astype(np.int64)


def _ranges(sections: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    if not sections.is_valid:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(sections.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))


def _counted(file_text: str, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(file_text)
        # Code points per token: a character cut by tokens belongs to the first of them.
        widths = np.array([sum(codec.letter_byte.get(c, 0x80) & 0xC0 != 0x80 for c in token) for token in codec.tokens])
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                raw = [t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]
                texts = [codec.split(t) for t in raw]
                fresh = list(set().union(*texts).difference(known))
                if len(known) + len(fresh) > KEPT_PIECES:
                    known = {}
                    fresh = list(set().union(*texts))
                for piece, ids in zip(fresh, codec.encode_pieces(fresh), strict=True):
                    known[piece] = widths[[codec.special[piece]] if piece in codec.special else ids]
                owner, begins, ends, counts = [], [], [], []
                for i, pieces in enumerate(texts):
                    begin, end = _lines(raw[i]) if batch.num_columns < 3 else _ranges(batch.column(2)[a + i])
                    if not len(begin):
                        continue
                    bounds = np.cumsum(np.concatenate([known[p] for p in pieces])) if pieces else np.empty(0, np.int64)
                    owner.append(np.full(len(begin), a + i))
                    begins.append(begin)
                    ends.append(end)
                    counts.append(tokens_before(bounds, end, rule) - tokens_before(bounds, begin, rule))
                if owner:
                    rows = np.concatenate(owner)
                    number = np.concatenate([np.arange(len(x)) for x in begins])
                    yield pa.record_batch([batch.column(0).take(pa.array(rows)), number.astype(np.int32), np.concatenate(begins), np.concatenate(ends),
                                           np.concatenate(counts)], ["doc_id", "section", "begin", "end", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, rule: str = "start") -> DataFrame:
    """Encode each whole text once and attribute its tokens to the text's sections.

    Takes ``doc_id``, ``text`` and, if present, ``sections``, an array of (begin, end) code
    point ranges; without it every line is a section. A token across a boundary goes to the section it starts in (``start``), the
    one it ends in (``end``), or to each by its share of the token's characters
    (``share``), so adjoining sections always add up to the whole text. Sections may
    overlap or reach past the text. The string of a special token in a text is that one token. Null or empty texts have no tokens; null or empty
    section lists give no rows. Returns doc_id, section, begin, end and n_tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(tokenizer, encoding="utf-8") as file:
        run = _counted(file.read(), rule)
    given = ["sections"] if "sections" in docs.columns else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *given).mapInArrow(
        run, "doc_id long, section int, begin long, end long, n_tokens double")
