"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Two tokens are linked where their byte ranges in a text overlap. For every pair of ids an
inverted bitmap says which documents link it. The documents of a block are numbered,
and a bitmap is kept as the list of its numbers or as bits, whichever is shorter. Further
bitmaps, the multiplicity planes, hold the binary digits of how often a document links the pair
beyond the first time. Their bit counts give the documents and the links of each pair over the
corpus. The same bitmaps then bring the scores of the pairs back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.bpe import KEPT_PIECES, Codec
from cardwatch.llm.storage import written
from cardwatch.llm.text import Words, byte_slices, text_of

BLOCK_BYTES = 1 << 24
BLOCK_DOCUMENTS = 1 << 14
_KEPT_LENGTH = 64
_SPACE_MARK = "▁"
_ROW = ("doc_id long, block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
        "pair long, weight long, documents int, postings binary")


class Chunks(Words):
    """Texts, each after one space, cut before single spaces between visible characters. No token crosses such a cut."""

    def __init__(self, texts: list[str]):
        data = " ".join(["", *texts]).encode()
        self.data = np.frombuffer(data, np.uint8)
        sizes = np.array([len(t.encode()) + 1 for t in texts], np.int64)
        starts = np.r_[0, np.cumsum(sizes)]
        # Other scripts have spaces of their own, so only ASCII and accented Latin letters count as visible.
        plain = (self.data > 0x20) & (self.data < 0x7F)
        opens = plain | (self.data == 0xC3)
        closes = plain.copy()
        closes[1:] |= self.data[:-1] == 0xC3
        cut = np.zeros(len(self.data), bool)
        cut[1:-1] = (self.data[1:-1] == 0x20) & closes[:-2] & opens[2:]
        cut[starts[:-1]] = True
        self.begin = np.flatnonzero(cut)
        self.end = np.r_[self.begin[1:], len(data)][:len(self.begin)]
        self.first = np.searchsorted(self.begin, starts)
        self.regular = closes[self.end - 1] & opens[np.minimum(self.begin + 1, len(data) - 1)]
        self.hashes = self._hash()


class Aligner:
    """Encodes chunks with both tokenizers and keeps what it found for the frequent short ones."""

    def __init__(self, file_text: str, model: bytes):
        self.codec = Codec(file_text)
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.size = self.pieces.vocab_size()
        letters = self.codec.letter_byte
        self.bytes_a = [bytes(letters[c] for c in token) if token not in self.codec.special else token.encode() for token in self.codec.tokens]
        name = self.pieces.id_to_piece
        self.bytes_b = [bytes([int(name(i)[3:-1], 16)]) if self.pieces.is_byte(i) else name(i).replace(_SPACE_MARK, " ").encode() for i in range(self.size)]
        self.length_a, self.length_b = (np.array(list(map(len, of)), np.int64) for of in (self.bytes_a, self.bytes_b))
        self.joins = all(" " not in name(i).replace(_SPACE_MARK, " ").lstrip(" ") for i in range(self.size))
        self.known: dict[bytes, tuple] = {}

    def _encode(self, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for text that begins with a space; None where their bytes differ from it."""
        text = data.decode()
        cut = self.codec.pieces(text)
        distinct = list(dict.fromkeys(cut))
        found = dict(zip(distinct, self.codec.encode_pieces(distinct), strict=True))
        a = [i for piece in cut for i in found[piece]]
        b = self.pieces.encode(text[1:])
        if b"".join(map(self.bytes_a.__getitem__, a)) != data or b"".join(map(self.bytes_b.__getitem__, b)) != data:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def _align(self, chunks: list[bytes]) -> list[tuple]:
        """For each chunk: ids linked, tokens of both, groups and their text. The chunks are encoded as one text."""
        found = self._encode(b"".join(chunks))
        if found is None:
            return [self._align([c])[0] for c in chunks] if len(chunks) > 1 else [None]
        a, b = found
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends, both = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        pairs = a[np.searchsorted(end_a, ends)] * self.size + b[np.searchsorted(end_b, ends)]
        group = np.r_[np.searchsorted(both, end_a), np.searchsorted(both, end_b)]
        order = np.argsort(group, kind="stable")
        last = both[group] == np.r_[end_a, end_b]
        marks = np.where(last, np.repeat([1, 2], [len(a), len(b)]), 0)[order].tolist()
        said = [f"{i}{',|;'[mark]}" for i, mark in zip(np.r_[a, b][order].tolist(), marks, strict=True)]
        stops = np.cumsum(list(map(len, chunks)))
        cuts = [np.r_[0, np.searchsorted(of, stops, side="right")] for of in (ends, end_a, end_b, both)]
        texts = (cuts[1] + cuts[2]).tolist()
        links, counts = cuts[0].tolist(), np.diff(np.stack(cuts[1:]), axis=1).T.tolist()
        return [(pairs[links[k]:links[k + 1]], *counts[k], "".join(said[texts[k]:texts[k + 1]])[:-1]) for k in range(len(chunks))]

    def chunks(self, found: Chunks) -> tuple[list[tuple | None], np.ndarray]:
        """What is known of each distinct chunk, and the number of the chunk at each place."""
        data = found.data.tobytes()
        _, at, number = np.unique(found.hashes, return_index=True, return_inverse=True)
        distinct = [data[a:b] for a, b in zip(found.begin[at].tolist(), found.end[at].tolist(), strict=True)]
        out = list(map(self.known.get, distinct))
        fresh = [k for k, x in enumerate(out) if x is None]
        regular = found.regular[at]
        alone = [k for k in fresh if not regular[k] or not self.joins]
        together = [k for k in fresh if regular[k] and self.joins]
        if len(self.known) + len(fresh) > KEPT_PIECES:
            self.known = {}
        for group in [together] * bool(together) + [[k] for k in alone]:
            for k, x in zip(group, self._align([distinct[k] for k in group]), strict=True):
                out[k] = x
                if x is not None and len(distinct[k]) <= _KEPT_LENGTH:
                    self.known[distinct[k]] = x
        return out, number


def _bitmaps(keys: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Per pair how many documents hold it and which, from sorted keys (pair, document)."""
    pair, place = keys // BLOCK_DOCUMENTS, keys % BLOCK_DOCUMENTS
    opens = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    size, width = np.diff(opens, append=len(keys)), -(-documents // 8)
    dense = 2 * size > width
    inside = np.repeat(dense, size)
    bits = np.zeros((int(dense.sum()), 8 * width), bool)
    bits[np.repeat(np.arange(len(bits)), size[dense]), place[inside]] = True
    lengths = np.where(dense, width, 2 * size)
    data, by_bits = np.empty(int(lengths.sum()), np.uint8), np.repeat(dense, lengths)
    data[by_bits] = np.packbits(bits, axis=1).ravel()
    data[~by_bits] = place[~inside].astype("<u2").view(np.uint8)
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pair[opens], size, pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _rows(**columns) -> pa.RecordBatch:
    """Rows of the common schema; columns that are not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [x.split() for x in _ROW.split(", ")]
    n = len(next(iter(columns.values())))
    return pa.record_batch([columns[name] if isinstance(columns.get(name), pa.Array) else pa.array(columns[name], kinds[kind]) if name in columns
                            else pa.nulls(n, kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def _linked(file_text: str, model: bytes, keep_groups: bool):
    """One row per document, and for each block of documents one row per pair and plane."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = Aligner(file_text, model), TaskContext.get().partitionId()
        block, held, documents, size = part << 32, [], 0, 0

        def postings() -> Iterator[pa.RecordBatch]:
            keys, times = (np.concatenate(x) for x in zip(*held, strict=True)) if held else (np.empty(0, np.int64), np.empty(0, np.int64))
            order = np.argsort(keys)
            keys, more, weight = keys[order], times[order] - 1, 1
            planes = [(1, keys)]
            while (more >= weight).any():
                planes.append((weight, keys[more & weight > 0]))
                weight *= 2
            for weight, of in planes:
                if len(of):
                    pair, count, bitmaps = _bitmaps(of, documents)
                    # The first plane counts documents; the others only add links.
                    first = of is keys
                    yield _rows(block=np.full(len(pair), block), pair=pair, weight=np.full(len(pair), 0 if first else weight), documents=count.astype(np.int32), postings=bitmaps)

        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                for low in range(a, b, BLOCK_DOCUMENTS):
                    ids = batch.column(0).slice(low, min(b - low, BLOCK_DOCUMENTS))
                    texts = [t or "" for t in batch.column(1).slice(low, len(ids)).to_pylist()]
                    if documents + len(texts) > BLOCK_DOCUMENTS or size > BLOCK_BYTES:
                        yield from postings()
                        block, held, documents, size = block + 1, [], 0, 0
                    cut = Chunks(texts)
                    found, number = aligner.chunks(cut)
                    bad = np.array([x is None for x in found], bool)
                    owner = text_of(cut.first, np.arange(len(number)))
                    whole = np.array([t != "" for t in texts], bool)
                    whole[owner[bad[number]]] = False
                    found = [x or (np.empty(0, np.int64), 0, 0, 0, "") for x in found]
                    pairs, links = np.concatenate([x[0] for x in found]), np.array([len(x[0]) for x in found], np.int64)
                    counts = np.array([x[1:4] for x in found], np.int64)

                    used = whole[owner]
                    at, of = number[used], owner[used]
                    starts, each = (np.cumsum(links) - links)[at], links[at]
                    steps = np.arange(int(each.sum())) - np.repeat(np.cumsum(each) - each, each)
                    keys, times = np.unique(pairs[np.repeat(starts, each) + steps] * BLOCK_DOCUMENTS + np.repeat(of, each) + documents, return_counts=True)
                    held.append((keys, times))

                    said = np.empty(len(found), object)
                    said[:] = [x[4] for x in found]
                    said, bounds = said[number].tolist(), cut.first.tolist()
                    groups = [";".join(said[x:y]) if good else "" for x, y, good in zip(bounds, bounds[1:], whole.tolist(), strict=False)]
                    sums = [np.bincount(of, counts[at, k], len(texts)).astype(np.int64) for k in range(3)]
                    columns = {"groups": groups} if keep_groups else {}
                    yield _rows(doc_id=ids, block=np.full(len(texts), block), place=np.arange(documents, documents + len(texts), dtype=np.int32),
                                n_a=sums[0], n_b=sums[1], n_groups=sums[2], n_links=np.bincount(of, each, len(texts)).astype(np.int64),
                                groups_sha256=[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], **columns)
                    documents, size = documents + len(texts), size + len(cut.data)
        yield from postings()
    return run


def _returned(rows: pa.Table) -> pa.Table:
    """Add the scores of all pairs of one block to its documents."""
    rows = rows.combine_chunks()
    size, times, links = (rows.column(k).to_numpy().astype(np.int64) for k in ("documents", "times", "links"))
    best, postings = rows.column("best").to_numpy(), rows.column("postings").combine_chunks()
    if isinstance(postings, pa.ChunkedArray):
        postings = postings.chunk(0)
    offsets = np.frombuffer(postings.buffers()[1], np.int32, len(postings) + 1, postings.offset * 4)
    data, lengths = np.frombuffer(postings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], np.diff(offsets)
    dense = lengths < 2 * size
    by_bits = np.repeat(dense, lengths)
    bits = np.unpackbits(data[by_bits].reshape(int(dense.sum()), -1), axis=1) if dense.any() else np.empty((0, 0), np.uint8)
    row, place = np.nonzero(bits)
    row = np.r_[np.flatnonzero(dense)[row], np.repeat(np.flatnonzero(~dense), size[~dense])]
    place = np.r_[place, data[~by_bits].view("<u2")].astype(np.int64)
    total, top = (np.zeros(int(place.max()) + 1, np.int64) for _ in range(2))
    np.add.at(total, place, (times * links)[row])
    np.add.at(top, place, (times * best)[row])
    return pa.table({"block": np.full(len(total), rows.column("block")[0].as_py()), "place": np.arange(len(total), dtype=np.int32), "n_best": top, "count_sum": total})


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, keep_groups: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level tokenizer file (A) with those of a sentencepiece model (B).

    Takes ``doc_id`` (any integer type) and ``text``; other columns are ignored. Every text is encoded
    whole, after one space, without special tokens. Returns two tables:

    * One row per input row: doc_id, n_a and n_b tokens, n_groups (the shortest stretches that both
      tokenizers bound), n_links, n_best (links whose pair is the most frequent of its B token,
      ties included), count_sum (the corpus-wide links of each link's pair, added up) and groups_sha256, the digest of
      ``a1,a2|b1;a3|b2``; with ``keep_groups`` also that text.
    * One row per linked pair of ids: a, b, documents, links and best.

    Null and empty texts have no tokens, and neither has a text that one of the tokenizers does not
    give back byte for byte; their digest is an empty string. Repeated rows count as often as they
    stand there, rows without an id are kept, and an empty table gives empty results.
    """
    with open(byte_tokenizer, encoding="utf-8") as file, open(piece_model, "rb") as model:
        run = _linked(file.read(), model.read(), keep_groups)
        size = SentencePieceProcessor(model_file=piece_model).vocab_size()
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ROW), "postings")
    documents, postings = rows.where("pair is null"), rows.where("pair is not null").select("block", "pair", "weight", "documents", "postings")
    times = F.greatest("weight", F.lit(1))
    counted = postings.groupBy("pair").agg(F.sum(F.when(F.col("weight") == 0, F.col("documents")).otherwise(0)).alias("documents"),
                                           F.sum(times * F.col("documents")).alias("links")).withColumn("b", F.col("pair") % size)
    # Written, so that Spark can split the postings of a very frequent pair; at most one row per B token is broadcast.
    counted = written(counted, "pairs")
    most = counted.groupBy("b").agg(F.max("links").alias("most"))
    pairs = counted.join(F.broadcast(most), "b").select("pair", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))
    scored = postings.join(pairs.select("pair", "links", F.col("best").cast("long").alias("best")), "pair")
    back = scored.select("block", times.alias("times"), "documents", "postings", "links", "best").groupBy("block").applyInArrow(
        _returned, "block long, place int, n_best long, count_sum long")
    found = documents.join(back, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256", *["groups"] * keep_groups)
    return found, pairs.select(F.floor(F.col("pair") / size).alias("a"), "b", "documents", "links", "best")
