"""Groups of near-duplicate documents from dart signatures and banded joining.

Texts are compared as sets of five-word shingles. A signature of 64 coordinates
is cut into 16 bands of 4; documents that agree in a whole band share a bucket.
Inside a bucket every document is compared with the bucket's most central member
only, so a bucket of n documents yields n - 1 pairs. Buckets are also cut finer
by two bands at once, which gives members far from the centre a closer partner.
Every pair is then checked on the full shingle sets.

Members unlike their bucket's centre can still be alike among themselves, as copies of
two texts made from one long template are. An exact join on rare shingles links what
the first pairs left in different groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.darts import signatures
from cardwatch.llm.storage import written
from cardwatch.llm.text import Spans, Words, byte_slices, inside_texts, mix, text_of

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
_FINER = (1, 3, 7)
_COUNT_BITS = 20
#: Sizes within a factor of this share a band.
_BAND = 1.02
_MARK_BITS = 24


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a batch and the text of each; a text of fewer words is one shingle."""
    spans = Spans(words.hashes)
    at = np.flatnonzero(inside_texts(words.first, size))
    hashes, owner = spans.windows(size)[at], text_of(words.first, at)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        hashes = np.r_[hashes, spans.hashes(words.first[short], words.first[short + 1])]
        owner = np.r_[owner, short]
    return hashes, owner


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                texts = batch.column(1).slice(a, b - a)
                hashes, owner = shingles(Words(texts), size)
                coordinates = signatures(hashes, owner, b - a, BANDS * ROWS).reshape(b - a, BANDS, ROWS)
                some = coordinates.any(axis=(1, 2))
                keys = np.zeros((b - a, BANDS), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(3) + coordinates[:, :, k])
                offsets = np.r_[0, np.cumsum(some * BANDS)].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].ravel().view(np.int64)))
                names = [hashlib.md5(t.encode()).digest() for t in texts.to_pylist()]
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(names, pa.binary()), lists], ["doc_id", "name", "keys"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                hashes, owner = shingles(Words(batch.column(1).slice(a, b - a)), size)
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
                hashes, owner = hashes[fresh], owner[fresh]
                offsets = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(a, b - a), lists], ["doc_id", "shingles"])
    return run


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Jaccard similarity of each pair of shingle sets."""
    for batch in batches:
        shares = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = len(np.intersect1d(x, y, assume_unique=True))
            shares.append(both / (len(x) + len(y) - both))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(shares, pa.float64())], ["a", "b", "similarity"])


def _partners(members: DataFrame) -> DataFrame:
    """Pairs of each bucket member with the bucket's most central one, the member of the fullest buckets."""
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = members.join(buckets, "bucket")
    central = crowded.groupBy("doc_id").agg(F.sum("n").alias("central"))
    ranked = crowded.join(central, "doc_id").select("bucket", "doc_id", "central")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("central", (-F.col("doc_id")).alias("back"))).alias("top"))
    leaders = leaders.select("bucket", (-F.col("top.back")).alias("leader"))
    return ranked.join(leaders, "bucket").where("doc_id != leader").select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def _places(shingle: np.ndarray) -> np.ndarray:
    return (mix(shingle.view(np.uint64)) >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall on each place of a table of fixed size."""
    counts = np.zeros(1 << _COUNT_BITS, np.int64)
    for batch in batches:
        counts += np.bincount(_places(batch.column(1).flatten().to_numpy()), minlength=len(counts))
    some = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(some), pa.array(counts[some])], ["place", "n"])


def _rarest(levels: np.ndarray, similarity: float):
    """The rarest shingles of each set, of which similar sets share one, with the set's size and how many are no rarer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = batch.column(1).flatten().to_numpy(), np.diff(batch.column(1).offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            seen = levels[_places(values)]
            order = np.lexsort((values, seen, owner))
            rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(values))
            some = np.flatnonzero((rest >= similarity * sizes[owner] - 1e-6) & (seen[order] > 0))
            yield pa.record_batch([batch.column(0).take(pa.array(owner[some])), pa.array(values[order[some]]), pa.array(sizes[owner[some]].astype(np.int64)),
                                   pa.array(rest[some].astype(np.int64))], ["doc_id", "shingle", "size", "rest"])
    return run


def _candidates(sets: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Pairs of sets in different groups, among them all that are similar.

    With shingles in order of rarity, the first one that two similar sets share leaves enough
    shingles after it in both. Counts only set the order, so shingles may share a count, and
    their rounded logarithms do.
    """
    found = sets.mapInArrow(_counts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).where("n > 1")
    found = found.select(F.col("place").cast("int"), F.least(F.lit(127), F.floor(4 * F.log2("n"))).cast("byte").alias("level")).toArrow()
    levels = np.zeros(1 << _COUNT_BITS, np.int8)
    levels[found["place"].to_numpy()] = found["level"].to_numpy()
    rare = sets.mapInArrow(_rarest(levels, similarity), "doc_id long, shingle long, size long, rest long")
    rare = written(rare.join(groups.withColumnRenamed("a", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")), "rare")
    mixed = rare.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
    rare = written(rare.join(mixed, "shingle"), "rare")

    # Similar sets of na <= nb shingles share at least c * (na + nb). What follows the first shared one in either set
    # must suffice, so each set bounds the size of the other.
    c = 1 / (1 + 1 / similarity) if similarity > 0 else 0.0
    size, rest = F.col("size"), F.col("rest")
    bound = F.floor((rest + 1e-6) / c - size) if c else F.lit(1 << 62)
    band = lambda n: F.floor(F.log(n) / float(np.log(_BAND))).cast("int")
    rare = rare.withColumn("bound", bound)
    smaller = rare.where("bound >= size").withColumn("band", band(size))
    largest = F.least(size, F.col("bound"))
    larger = rare.withColumn("least", F.greatest(F.lit(1), F.ceil(similarity * size - 1e-6))).where(largest >= F.col("least"))
    larger = larger.withColumn("band", F.explode(F.sequence(band(F.col("least")), band(largest)))).drop("least")
    # Groups are paired first, so that a large group costs nothing where it only meets itself.
    groups_of = lambda rows, x: rows.groupBy("shingle", "band", F.col("label").alias(f"l{x}")).agg(F.min("size").alias(f"n{x}"), F.max("bound").alias(f"m{x}"))
    fits = (F.col("na") <= F.col("mb")) & (F.col("nb") <= F.col("ma"))
    met = groups_of(smaller, "a").join(groups_of(larger, "b"), ["shingle", "band"]).where("la != lb").where(fits).select("shingle", "band", "la", "lb")
    side = lambda rows, x: rows.select("shingle", "band", F.col("label").alias(f"l{x}"), F.col("doc_id").alias(x), F.col("size").alias(f"n{x}"), F.col("bound").alias(f"m{x}"))
    pairs = met.join(side(smaller, "a"), ["shingle", "band", "la"]).join(side(larger, "b"), ["shingle", "band", "lb"]).where(fits).where("na <= nb")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _close(partners: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets are similar."""
    pairs = partners.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    pairs = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    return pairs.mapInArrow(_similar, "a long, b long, similarity double").where(F.col("similarity") >= similarity).select("a", "b")


def _only_marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is among ``ids``, and a few others, found without a shuffle of the rows.

    The ids set bits of a table of fixed size, which is broadcast. The more ids there are, the more other rows pass.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MARK_BITS)
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    return rows.withColumn("word", word).join(F.broadcast(marks), "word").where(F.bit_get("marks", bit) == 1).select(*rows.columns)


def components(pairs: DataFrame) -> DataFrame:
    """The smallest id that each id of the pairs (a, b) is linked to, directly or through others.

    Each round passes the smallest label across all pairs and then follows labels
    to their own label, so the rounds grow with the logarithm of the longest chain.
    """
    links = written(pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = written(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        seen = links.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("seen"))
        nearer = labels.join(seen, "a").select("a", "label", F.least("label", "seen").alias("near"))
        owns = labels.select(F.col("a").alias("near"), F.col("label").alias("far"))
        after = written(nearer.join(owns, "near").select("a", F.least("near", "far").alias("next"), "label"), "labels")
        labels = after.select("a", F.col("next").alias("label"))
        if after.where("next < label").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """Group documents whose texts share at least ``similarity`` of their shingles of ``shingle`` words.

    Takes ``doc_id`` (any integer type) and ``text``; other columns are ignored. Returns
    one row per distinct id: doc_id, group_id (the smallest id of its group) and
    kept, true for that one document. Equal texts are always one group, texts
    shorter than a shingle count as one shingle, and a document with a null or
    wordless text forms a group of its own. Rows without an id are left out; of
    rows that repeat an id the smallest text speaks for it.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = written(rows.mapInArrow(_signatures(shingle), "doc_id long, name binary, keys array<long>"), "signatures")
    owned = signed.groupBy("doc_id").agg(F.min("name").alias("name"), F.min_by("keys", "name").alias("keys"))
    worded = owned.where("size(keys) > 0")
    texts = worded.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.any_value("keys").alias("keys"))

    texts_by_id = texts.select(F.col("first").alias("doc_id"), "keys")
    bands = texts_by_id.select("doc_id", F.posexplode("keys").alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").select("band", "key")
    # Only ids travel with the bands; the signatures of those that share one are fetched afterwards.
    sharing = written(bands.join(shared, ["band", "key"]).select("doc_id").distinct(), "sharing")
    crowded = _only_marked(texts_by_id, sharing).join(sharing, "doc_id")
    band = F.sequence(F.lit(0), F.lit(BANDS - 1))
    buckets = F.concat(
        F.transform(band, lambda i: F.xxhash64(i, F.get("keys", i))),
        *[F.transform(band, lambda i, d=d: F.xxhash64(i, F.lit(d), F.get("keys", i), F.get("keys", (i + d) % BANDS))) for d in _FINER])
    members = written(crowded.select("doc_id", F.explode(buckets).alias("bucket")), "buckets")
    partners = written(_partners(members), "partners")

    compared = partners.select(F.col("a").alias("doc_id")).union(partners.select("b")).distinct()
    ranked = _only_marked(rows, compared).join(compared, "doc_id").mapInArrow(_sets(shingle), "doc_id long, shingles array<long>")
    sets = written(ranked.groupBy("doc_id").agg(F.any_value("shingles").alias("shingles")), "shingles")
    groups = components(_close(partners, sets, similarity))
    further = written(_close(written(_candidates(sets, groups, similarity), "candidates"), sets, similarity), "further")
    if not further.isEmpty():
        groups = components(groups.select("a", F.col("label").alias("b")).union(further))
    groups = groups.withColumnRenamed("a", "first")
    # Written, so that Spark sees its size and can split the copies of a very frequent text.
    copies = written(texts.where("first < last").select("name", "first"), "copies")
    members = owned.select("doc_id", "name").join(copies, "name", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first"))
    return members.join(groups, "first", "left").select(
        "doc_id", F.coalesce("label", "first").alias("group_id"), (F.col("doc_id") == F.coalesce("label", "first")).alias("kept"))
