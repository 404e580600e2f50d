"""Order statistics without a global sort.

A global ``row_number`` or running sum over an unpartitioned window moves all
rows into one task. The helpers here keep the work distributed:

* ``kth_smallest`` finds the k-th key by counting rows per value bucket
  (at most ``buckets`` counts reach the driver per pass) and narrowing into the
  bucket that holds it, so a time split becomes a cutoff key and a filter.
* ``values_at`` finds the values at many places of one column in three passes.
* ``running_totals`` totals each order bucket, prefix-sums that small table,
  and runs the window only inside each bucket.
* ``global_positions`` numbers rows 0..n-1 by any sort key: a distributed sort,
  then one offset per sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence
import math
from dataclasses import dataclass
from fractions import Fraction
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import with_row_values
from cardwatch.session import shared_dir

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Width of the first time buckets of a split search (about 9.5 hours): a century is ~90,000 buckets.
TIME_BUCKET_MICROS = 1 << 35
# Candidate rows collected to the driver once a search has narrowed to them.
LOCAL_ROWS = 4096
# Rows that one window task sorts for running totals, and the most buckets a part is cut into at a time.
BUCKET_ROWS = 1_000_000
MOST_BUCKETS = 1024
# Bucket edges or offsets that are broadcast (8 bytes each); beyond that Spark chooses the join.
BROADCAST_ENTRIES = 4_000_000


def micros_to_datetime(micros: int) -> datetime:
    """Microseconds since the epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def _bucket_counts(df: DataFrame, c: str, lo: int, width: int) -> list[tuple[int, int]]:
    bucket = F.floor((F.col(c) - F.lit(lo)) / F.lit(width)).cast("long")
    return sorted((r[0], r[1]) for r in df.groupBy(bucket.alias("b")).count().collect())


def _pick(counts: list[tuple[int, int]], k: int) -> tuple[int, int, int]:
    """(bucket, rows before it, rows in it) for the bucket holding the k-th row."""
    seen = 0
    for b, cnt in counts:
        if seen + cnt >= k:
            return b, seen, cnt
        seen += cnt
    raise ValueError(f"asked for row {k} of {seen}")


def kth_smallest(
    keys: DataFrame,
    cols: Sequence[str],
    k: int,
    buckets: int = 2048,
    local_rows: int = 4096,
    first_width: int | None = None,
) -> tuple:
    """The k-th smallest (1-based) row of ``keys`` in lexicographic order of ``cols``.

    ``keys`` holds distinct, non-null integer columns. Each pass counts rows in
    equal-width buckets of the current column and keeps the bucket holding the
    k-th row; a bucket's width shrinks by ``buckets`` per pass, so a 64-bit
    column needs at most six passes. With ``first_width`` the first pass uses
    buckets of that fixed width from 0 and needs no range scan first. Once at
    most ``local_rows`` rows remain they are collected.
    """
    cols = list(cols)
    current = keys.select(*cols)
    known: tuple[int, int] | None = None  # rows left and, once known, nothing else
    for i, c in enumerate(cols):
        if i == 0 and first_width:
            counts = _bucket_counts(current, c, 0, first_width)
            b, before, n = _pick(counts, k)
            k -= before
            start = b * first_width
            current = current.filter((F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(start + first_width)))
            known = (n, 0)
        while True:
            if known is not None and known[0] <= local_rows:
                rows = sorted(tuple(r) for r in current.collect())
                return rows[k - 1]
            n, lo, hi = current.agg(F.count(F.lit(1)), F.min(c), F.max(c)).first()
            if n < k:
                raise ValueError(f"asked for row {k} of {n}")
            if n <= local_rows:
                rows = sorted(tuple(r) for r in current.collect())
                return rows[k - 1]
            if lo == hi:
                current = current.filter(F.col(c) == F.lit(lo))
                known = None
                break
            width = (hi - lo) // buckets + 1
            b, before, cnt = _pick(_bucket_counts(current, c, lo, width), k)
            k -= before
            start = lo + b * width
            current = current.filter((F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(start + width)))
            known = (cnt, 0)
    rows = sorted(tuple(r) for r in current.collect())
    return rows[k - 1]


@dataclass(frozen=True)
class TimeCutoff:
    """The last key of the first part of a time-ordered table, or None when that part is empty."""

    micros: int | None
    key: int | None
    rows: int
    first_rows: int

    def is_first(self, ts: str, key: str) -> Column:
        """True for rows at or before the cutoff in (time, key) order."""
        if self.micros is None:
            return F.lit(False)
        at = F.lit(micros_to_datetime(self.micros))
        return (F.col(ts) < at) | ((F.col(ts) == at) & (F.col(key) <= F.lit(self.key)))


def time_cutoff(df: DataFrame, ts: str, key: str, fraction: float) -> TimeCutoff:
    """Cutoff so that the first ``floor(fraction * n)`` distinct keys in (ts, key) order fall at or before it.

    Rows sharing ``key`` are copies and count once. Only the two ordering
    columns are read. One pass counts distinct keys per fixed time bucket
    (this also gives n); the bucket holding the cutoff is then read again
    with its time range pushed into the scan, before de-duplication (copies
    share their time), and searched on its own. Nothing is cached.
    """

    def keys_between(lo: int | None = None, hi: int | None = None) -> DataFrame:
        rows = df
        if lo is not None:
            rows = rows.filter(
                (F.col(ts) >= F.lit(micros_to_datetime(lo))) & (F.col(ts) < F.lit(micros_to_datetime(hi)))
            )
        return rows.select(F.unix_micros(F.col(ts)).alias("t"), F.col(key).alias("k")).dropDuplicates(["k"])

    width = TIME_BUCKET_MICROS
    counts = _bucket_counts(keys_between(), "t", 0, width)
    n = sum(cnt for _, cnt in counts)
    first = math.floor(Fraction(str(fraction)) * n)
    if first == 0:
        return TimeCutoff(None, None, n, 0)
    b, before, in_bucket = _pick(counts, first)
    inside = keys_between(b * width, (b + 1) * width)
    if in_bucket <= LOCAL_ROWS:
        t, k = sorted(tuple(r) for r in inside.select("t", "k").collect())[first - before - 1]
    else:
        inside = inside.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            t, k = kth_smallest(inside, ["t", "k"], first - before, local_rows=LOCAL_ROWS)
        finally:
            inside.unpersist()
    return TimeCutoff(int(t), int(k), n, first)


def count_below(edges: Column, value: Column, n_edges: int) -> Column:
    """Number of entries of the sorted array ``edges`` (length ``n_edges``) that are < ``value``.

    A binary search written as nested CASE expressions: about log2(n_edges)
    comparisons per row, all in generated code.
    """

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.element_at(edges, mid + 1) < value, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, n_edges)


def range_numbers(df: DataFrame, edges: dict[str, Sequence[float]]) -> DataFrame:
    """Add ``<column>_range`` for each column of ``edges``: how many of its edges are < the value.

    The edges are distinct and ascending, the values numbers other than NaN. One call per value searches
    hundreds of edges, for which ``count_below`` would make an expression too long to be compiled well.
    """
    # A bucket begins at its lower edge, which here still belongs to the range before.
    splits = {c: [-math.inf, *(math.nextafter(e, math.inf) for e in found if e < math.inf), math.inf] for c, found in edges.items()}
    cut = {c: at for c, at in splits.items() if len(at) > 2}
    if cut:
        df = Bucketizer(splitsArray=list(cut.values()), inputCols=list(cut), outputCols=[f"{c}_range" for c in cut]).transform(df)
    return df.withColumns({f"{c}_range": F.col(f"{c}_range").cast("int") if c in cut else F.lit(0) for c in edges})


def values_at(df: DataFrame, c: str, places: Sequence[int], cuts: int = 512) -> list[float]:
    """The values at the given places (from 1) of the rows in the order of ``c``, a double without null and NaN.

    Approximate quantiles cut the rows into ranges, whose rows are counted. Only the ranges that hold
    a wanted place are then ordered. The cuts affect balance, not the result.
    """
    number = f"{c}_range"
    edges = df.agg(F.percentile_approx(c, [i / cuts for i in range(1, cuts)], 10 * cuts)).first()[0]
    ranged = range_numbers(df.select(c), {c: sorted(set(edges or []))})
    seen, wanted, left = 0, [], sorted(set(places))
    for at, rows in sorted(tuple(r) for r in ranged.groupBy(number).count().collect()):
        while left and left[0] <= seen + rows:
            wanted.append((at, left[0] - seen, left.pop(0)))
        seen += rows
    if left:
        raise ValueError(f"asked for row {left[0]} of {seen}")
    held = ranged.filter(F.col(number).isin(sorted({at for at, _, _ in wanted}))).groupBy(number, c).count()
    upto = held.withColumn("_upto", F.sum("count").over(Window.partitionBy(number).orderBy(c)))
    inside = df.sparkSession.createDataFrame(wanted, f"{number} INT, _inside LONG, _place LONG")
    found = upto.join(F.broadcast(inside), number).filter(F.col("_inside").between(F.col("_upto") - F.col("count") + 1, F.col("_upto")))
    values = dict(tuple(r) for r in found.select("_place", c).collect())
    return [values[k] for k in places]


def _bucket_edges(df: DataFrame, part: Sequence[str], order: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    return df.groupBy(*part).agg(
        F.percentile_approx(F.col(order), probs, 10 * buckets).alias("_edges")
    )


def running_totals(
    df: DataFrame,
    part: Sequence[str],
    order: str,
    values: Sequence[str],
    suffix: str = "_cum",
    tiebreak: Sequence[str] = (),
    bucket_rows: int = BUCKET_ROWS,
    rows_hint: int | None = None,
    most_buckets: int = MOST_BUCKETS,
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows of the same ``part`` with ``order`` <= this row's.

    ``df`` has one row per (part, order, *tiebreak) value (aggregate first). Each part is
    cut into order buckets of about ``bucket_rows`` rows by approximate quantiles, so
    the number of tasks follows the number of rows. The window runs inside each bucket,
    and every bucket but a part's first starts from the prefix sum of the bucket totals.
    A part that needs more than ``most_buckets`` is cut into that many, and these are cut again.
    Tables of edges and offsets are broadcast up to ``BROADCAST_ENTRIES``.
    The cuts affect balance, not the result.

    The rows per part are counted first, unless the caller knows by ``rows_hint`` that
    no part fills more than one bucket.
    """
    part = list(part)
    largest, parts = rows_hint, 1
    if largest is None or largest > bucket_rows:
        largest, parts = df.groupBy(*part).count().agg(F.max("count"), F.count(F.lit(1))).first()
    wanted = -(-(largest or 0) // bucket_rows)
    bucketed, cuts = df, []
    while wanted > 1:
        buckets = min(most_buckets, wanted)
        keys, bucket = [*part, *cuts], f"_bucket{len(cuts)}"
        edges = _bucket_edges(bucketed, keys, order, buckets)
        parts *= buckets
        with_edges = bucketed.join(_broadcast_up_to(edges, parts), keys, "left") if keys else with_row_values(bucketed, edges)
        bucketed = with_edges.withColumn(bucket, count_below(F.col("_edges"), F.col(order), buckets - 1)).drop("_edges")
        cuts.append(bucket)
        wanted = -(-wanted // most_buckets)
    keys = [*part, *cuts]
    within = Window.partitionBy(*keys).orderBy(order, *tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    out = bucketed.select("*", *[F.sum(v).over(within).alias(f"{v}{suffix}") for v in values])
    if not cuts:
        return out
    totals = bucketed.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(*part).orderBy(*cuts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}_offset") for v in values])
    out = out.join(_broadcast_up_to(offsets, parts), keys, "left")
    return out.select(*df.columns, *[(F.col(f"{v}{suffix}") + F.col(f"_{v}_offset")).alias(f"{v}{suffix}") for v in values])


def _broadcast_up_to(table: DataFrame, entries: int) -> DataFrame:
    return F.broadcast(table) if entries <= BROADCAST_ENTRIES else table


def global_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows 0..n-1 by ``order``, columns of any sortable type that tell all rows apart.

    Spark sorts the rows into ranges, as many as the session's shuffle partitions. The sorted rows are
    checkpointed, so that counting and numbering see the same ranges; then each range starts at
    the number of rows before it. Only these counts reach the driver.
    """
    place = F.monotonically_increasing_id()  # the number of the range, then that of the row in it
    shared_dir(df.sparkSession)
    ranged = df.orderBy(*order).withColumn("_place", place).checkpoint()
    part = F.shiftright("_place", 33)
    counts = sorted(tuple(r) for r in ranged.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for number, rows in counts:
        starts.append((number, total - (number << 33)))
        total += rows
    shifts = df.sparkSession.createDataFrame(starts, "_part LONG, _shift LONG")
    numbered = ranged.join(F.broadcast(shifts), part == F.col("_part"))
    return numbered.select((F.col("_place") + F.col("_shift")).alias(name), *df.columns)


def positions_by_weight(
    df: DataFrame,
    order: str,
    weight: str,
    tiebreak: Sequence[str] = (),
    chunk: int = 1_000_000,
    name: str = "position",
    rows_hint: int | None = None,
) -> DataFrame:
    """Expand each row into ``weight`` rows numbered consecutively in (order, *tiebreak) order from 0.

    ``df`` holds distinct rows with a count of copies in ``weight``. Start
    positions come from ``running_totals``; rows with more than ``chunk``
    copies are first cut into chunk descriptors that are spread over tasks
    before expansion, so one heavily repeated row never lands in one task.
    """
    cum = running_totals(df, [], order, [weight], tiebreak=tiebreak, rows_hint=rows_hint)
    cum = cum.withColumn("_start", F.col(f"{weight}_cum") - F.col(weight)).drop(f"{weight}_cum")
    keep = [c for c in df.columns if c != weight]
    small = cum.filter(F.col(weight) <= chunk).select(
        *keep, F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col(weight) - 1)).alias(name)
    )
    chunks = cum.filter(F.col(weight) > chunk).select(
        *keep,
        "_start",
        weight,
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(weight) - 1) / F.lit(chunk)).cast("long"))).alias(
            "_chunk"
        ),
    )
    lo = F.col("_start") + F.col("_chunk") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk), F.col("_start") + F.col(weight)) - 1
    big = chunks.repartition(F.col("_chunk")).select(*keep, F.explode(F.sequence(lo, hi)).alias(name))
    return small.unionByName(big)
