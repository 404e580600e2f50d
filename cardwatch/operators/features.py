"""Feature computation, snapshots, lookups and point-in-time joins.

The point-in-time (as-of) join is the central piece. Spark has no native
as-of join, and the obvious forms do not scale: a window over all rows of an
entity puts a hot entity (a third of all rows) into one task, and a range
join emits every feature row in the TTL for every transaction. Two plans
avoid both, chosen by the size of the de-duplicated feature history:

* Small history: each feature row becomes its validity interval (until the
  next row or the TTL), expanded into the UTC days it touches and broadcast.
  Lookups join on (entity, day) by hash and check the interval; the lookup
  side is never shuffled and hot entities cost nothing extra.
* Large history: the lookups and feature rows of an entity meet in one group,
  where every lookup takes the last feature row at or before it; the TTL is
  checked last. Only entities with many rows are cut into time buckets, the
  narrower the more rows they have, so no group grows with a hot entity. For
  each of their buckets holding lookups, the newest feature row of any earlier
  bucket is found on a per-bucket summary table (one row per entity and
  bucket) and carried in.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import nan_to_null
from cardwatch.operators.dedup import latest_per_key

FEATURE_COLUMNS = ["avg_amount", "transaction_count", "fraud_rate"]
# Defaults used together when any stored feature is missing.
FEATURE_DEFAULTS = {"avg_amount": 100.0, "transaction_count": 0, "fraud_rate": 0.05}
FEATURE_TTL = timedelta(days=7)
LIVE, FALLBACK = "live", "fallback"

# Largest feature snapshot joined by broadcast; larger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest feature history (rows after de-duplication) an as-of join broadcasts as validity intervals.
ASOF_BROADCAST_ROWS = 100_000
# Events of a key above which its running totals are cut into time buckets of about as many events.
HOT_BUCKET_ROWS = 1_000_000
# Lookups and feature rows of a key above which an as-of join cuts them into time buckets of at most about as many rows.
ASOF_GROUP_ROWS = 100_000
# Most hot keys that are fetched at once, so that the plans using them do not search for them again.
FETCHED_HOT_KEYS = 10_000


def join_small(df: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` onto ``df``, broadcasting it only after checking its row count."""
    rows = small.count()
    right = F.broadcast(small) if rows <= max_rows else small
    return df.join(right, on, how)


def merchant_stats(
    df: DataFrame,
    key: str = "merchant_category",
    amount: str = "amount",
    label: str = "is_fraud",
    ts: str = "event_timestamp",
) -> DataFrame:
    """Per non-null category: mean and count of amounts (null and NaN left out), fraud rate over all rows, latest time.

    One aggregation computes all four; means are narrowed to float as stored
    in the feature table.
    """
    value = nan_to_null(amount)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.avg(value).cast("float").alias("avg_amount"),
            F.count(value).alias("transaction_count"),
            F.avg(F.col(label)).cast("float").alias("fraud_rate"),
            F.max(ts).alias("event_timestamp"),
        )
    )


def newest_per_entity(
    features: DataFrame,
    keys: Sequence[str],
    ts: str = "event_timestamp",
    written: str = "created_at",
    start: datetime | None = None,
    end: datetime | None = None,
    start_inclusive: bool = True,
) -> DataFrame:
    """The row with the latest (ts, written) per entity, optionally within [start, end] on ``ts``.

    The chosen row is kept whole: its null features stay null.
    """
    rows = features
    if start is not None:
        lo = F.lit(start).cast("timestamp")
        rows = rows.filter(F.col(ts) >= lo if start_inclusive else F.col(ts) > lo)
    if end is not None:
        rows = rows.filter(F.col(ts) <= F.lit(end).cast("timestamp"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return latest_per_key(rows.filter(cond), keys, [ts, written])


def upsert_snapshot(previous: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entities in ``delta`` take their delta row; the others keep their previous row."""
    keys = list(keys)
    kept = previous.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta)


def with_fallback(df: DataFrame, status: str = "feature_status") -> DataFrame:
    """Replace all three features by their defaults when any is missing, and record which was used.

    The replacement is shared: a single null feature never mixes with stored values.
    """
    any_missing = F.lit(False)
    for c in FEATURE_COLUMNS:
        any_missing = any_missing | F.col(c).isNull()
    out = df.withColumn("_missing", any_missing)
    out = out.select(
        *[c for c in df.columns if c not in FEATURE_COLUMNS],
        F.when(F.col("_missing"), F.lit(FEATURE_DEFAULTS["avg_amount"])).otherwise(F.col("avg_amount").cast("double")).alias("avg_amount"),
        F.when(F.col("_missing"), F.lit(FEATURE_DEFAULTS["transaction_count"]).cast("long"))
        .otherwise(F.col("transaction_count").cast("long"))
        .alias("transaction_count"),
        F.when(F.col("_missing"), F.lit(FEATURE_DEFAULTS["fraud_rate"])).otherwise(F.col("fraud_rate").cast("double")).alias("fraud_rate"),
        F.when(F.col("_missing"), F.lit(FALLBACK)).otherwise(F.lit(LIVE)).alias(status),
    )
    return out


def _bucket_by(ts: str, present: Column, base_micros: int) -> Column:
    """Bucket id of an instant: by the width of a hot key (``_w``, microseconds); all rows of another key share one.

    Rows without a key match nothing, so they are spread by the base width.
    """
    width = F.coalesce(F.col("_w"), F.when(~present, F.lit(base_micros)))
    return F.when(width.isNull(), F.lit(0)).otherwise(F.floor(F.unix_micros(ts) / width)).cast("long")


def hot_key_widths(left: DataFrame, keys: Sequence[str], ts: str, base_micros: int, target_rows: int) -> DataFrame | None:
    """Narrower bucket widths for keys with more than ``target_rows`` rows: about ``target_rows`` rows per bucket.

    A key's width is its time span divided by the buckets it needs, never
    wider than the base width nor narrower than one second. One small
    aggregate finds the keys; None when there are none. The table has at
    most ``rows / target_rows`` entries and is broadcast after a size check.
    """
    keys = list(keys)
    stats = left.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_lo"), F.max(ts).alias("_hi")
    ).filter(F.col("_n") > F.lit(target_rows))
    span = F.unix_micros("_hi") - F.unix_micros("_lo") + F.lit(1)
    needed = F.ceil(F.col("_n") / F.lit(target_rows))
    width = F.least(F.lit(base_micros), F.greatest(F.lit(1_000_000), F.floor(span / needed))).cast("long")
    table = stats.select(*[F.col(k).alias(f"_wk_{k}") for k in keys], width.alias("_w"))
    found = table.take(FETCHED_HOT_KEYS + 1)
    if not found:
        return None
    if len(found) <= FETCHED_HOT_KEYS:
        return F.broadcast(left.sparkSession.createDataFrame(found, table.schema))
    return F.broadcast(table) if table.count() <= BROADCAST_ROW_LIMIT else table


def _with_width(df: DataFrame, widths: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    if widths is None:
        return df.withColumn("_w", F.lit(None).cast("long"))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_wk_{k}")
        cond = c if cond is None else cond & c
    joined = df.join(widths, cond, "left")
    return joined.drop(*[f"_wk_{k}" for k in keys])


def _ttl_interval(ttl: timedelta) -> Column:
    return F.make_dt_interval(F.lit(ttl.days), F.lit(0), F.lit(0), F.lit(ttl.seconds + ttl.microseconds / 1e6))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str = "event_timestamp",
    values: Sequence[str] = FEATURE_COLUMNS,
    ttl: timedelta | None = FEATURE_TTL,
    right_order: Sequence[str] = ("created_at",),
    bucket_seconds: int = 3600,
    found_ts: str = "feature_timestamp",
    strategy: str = "auto",
    target_rows: int = ASOF_GROUP_ROWS,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """For every left row, the right row of the same keys with the latest ``right_ts`` <= ``left_ts``.

    Among right rows tied on time, the largest ``right_order`` wins. With a
    ``ttl``, a match older than ``left_ts - ttl`` is dropped (both ends
    inclusive). Every left row is kept; unmatched ones get nulls. Adds
    ``found_ts`` and ``values`` to the left columns.

    ``strategy``: 'intervals' turns each right row into its validity interval
    and broadcasts the intervals (the left side is not shuffled at all);
    'buckets' runs the time-bucketed plan of the module notes; 'auto' counts
    the de-duplicated right rows and broadcasts up to ``ASOF_BROADCAST_ROWS``
    (with a TTL, which bounds every interval), else buckets. In the bucketed
    plan, only keys with more than ``target_rows`` rows on both sides together
    are cut, into buckets of ``bucket_seconds`` or less that hold about
    ``target_rows`` rows. ``drawn_from`` is a table with all keys and times of
    ``left`` that is cheaper to read, such as the one before copies were removed;
    hot keys and their buckets are looked up there.
    """
    keys = list(keys)
    values = list(values)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()

    # 1. One right row per (keys, time).
    r = right.select(*keys, right_ts, *values, *right_order).filter(not_null & F.col(right_ts).isNotNull())
    r = latest_per_key(r, [*keys, right_ts], list(right_order)).select(*keys, right_ts, *values)
    if strategy not in ("auto", "intervals", "buckets"):
        raise ValueError(f"unknown as-of strategy {strategy!r}")
    if ttl is not None and strategy != "buckets":
        if strategy == "intervals" or r.count() <= ASOF_BROADCAST_ROWS:
            return _asof_intervals(left, r, keys, left_ts, right_ts, values, ttl, found_ts)
    asked = (left if drawn_from is None else drawn_from).select(*keys, F.col(left_ts).alias("_t"))
    widths = hot_key_widths(
        asked.unionByName(right.select(*keys, F.col(right_ts).alias("_t"))), keys, "_t", bucket_seconds * 1_000_000, target_rows)
    return _asof_buckets(left, r, keys, left_ts, right_ts, values, ttl, bucket_seconds, found_ts, not_null, asked, widths)


def _asof_intervals(
    left: DataFrame,
    r: DataFrame,
    keys: list[str],
    left_ts: str,
    right_ts: str,
    values: list[str],
    ttl: timedelta,
    found_ts: str,
) -> DataFrame:
    """Broadcast plan: each feature row is valid from its time until the next row or the TTL, whichever is first.

    Intervals are expanded into the UTC days they touch (at most TTL + 1 days
    each), so lookups join on (keys, day) by hash and check the interval;
    intervals of a key never overlap, so each lookup matches at most once.
    """
    following = Window.partitionBy(*keys).orderBy(right_ts)
    horizon = F.col(right_ts) + _ttl_interval(ttl) + F.expr("INTERVAL 1 MICROSECOND")
    nxt = F.lead(right_ts).over(following)
    intervals = r.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(right_ts).alias("_from"),
        F.when(nxt.isNotNull(), F.least(nxt, horizon)).otherwise(horizon).alias("_to"),
        *[F.col(v).alias(f"_v_{v}") for v in values],
    )
    last_micro = F.col("_to") - F.expr("INTERVAL 1 MICROSECOND")
    by_day = intervals.withColumn("_day", F.explode(F.sequence(F.to_date("_from"), F.to_date(last_micro))))
    cond = F.to_date(F.col(left_ts)) == F.col("_day")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_k_{k}"))
    cond = cond & (F.col(left_ts) >= F.col("_from")) & (F.col(left_ts) < F.col("_to"))
    joined = left.join(F.broadcast(by_day), cond, "left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        F.col("_from").alias(found_ts),
        *[F.col(f"_v_{v}").alias(v) for v in values],
    )


def _asof_buckets(
    left: DataFrame,
    r: DataFrame,
    keys: list[str],
    left_ts: str,
    right_ts: str,
    values: list[str],
    ttl: timedelta | None,
    bucket_seconds: int,
    found_ts: str,
    not_null: Column,
    asked: DataFrame,
    widths: DataFrame | None,
) -> DataFrame:
    """Plan for large feature histories: one group per key, or per time bucket of a hot key (see the module notes)."""
    base = bucket_seconds * 1_000_000
    payload = F.struct(F.col(right_ts).alias("ts"), *[F.col(v) for v in values])
    r = _with_width(r, widths, keys).select(
        *keys, "_w", _bucket_by(right_ts, not_null, base).alias("_b"), F.col(right_ts).alias("_t"), payload.alias("_r")
    )
    lookups = _with_width(left, widths, keys).select(
        *left.columns, _bucket_by(left_ts, not_null, base).alias("_b"), F.col(left_ts).alias("_t"), F.lit(True).alias("_asks")
    )

    # 2. Carry-in for hot keys: the newest right row of any earlier bucket, per (keys, bucket) with lookups.
    found = r.drop("_w")
    if widths is not None:
        hot = F.col("_w").isNotNull()
        asked = _with_width(asked, widths, keys).filter(hot)
        asked = asked.select(*keys, _bucket_by("_t", not_null, base).alias("_b"), F.lit(True).alias("_asks")).distinct()
        per_bucket = r.filter(hot).drop("_w").unionByName(asked, allowMissingColumns=True).groupBy(*keys, "_b").agg(
            F.max_by("_r", "_t").alias("_last"), F.max("_asks").alias("_asks"))
        earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        carried = per_bucket.select(*keys, "_b", "_asks", F.last("_last", ignorenulls=True).over(earlier).alias("_r"))
        carried = carried.filter(F.col("_asks") & F.col("_r").isNotNull())
        found = found.unionByName(carried.select(*keys, "_b", F.col("_r.ts").alias("_t"), "_r"))

    # 3. Order lookups after feature rows at equal times; take the last feature row so far.
    both = lookups.unionByName(found, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_b").orderBy("_t", F.col("_asks").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("_m", F.last("_r", ignorenulls=True).over(so_far)).filter(F.col("_asks"))

    m = F.col("_m")
    if ttl is not None:
        m = F.when(m["ts"] >= F.col("_t") - _ttl_interval(ttl), m)
    return matched.withColumn("_m", m).select(
        *left.columns,
        F.col("_m.ts").alias(found_ts),
        *[F.col(f"_m.{v}").alias(v) for v in values],
    )


def known_history(features: DataFrame, keys: Sequence[str], event: str = "event_timestamp", written: str = "created_at",
                  values: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Which feature row was current from each moment on at which a row of its entity became known.

    A row is known from the later of its event and its write time. Returns the keys,
    ``known_at`` and ``current``, the known row with the latest event, then the latest write time (of
    equal ones a row without nulls). Rows that were known late never change an earlier moment.

    The running maximum is taken inside each (entity, day) and starts from the maximum of the
    days before, so no window spans the whole history of an entity.
    """
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    complete = F.lit(True)
    for v in values:
        complete = complete & F.col(v).isNotNull()
    row = F.struct(F.col(event), F.col(written), complete.alias("complete"), *values)
    rows = features.filter(present).select(*keys, F.greatest(event, written).alias("known_at"), row.alias("_row"))
    rows = rows.groupBy(*keys, "known_at").agg(F.max("_row").alias("_row")).withColumn("_day", F.to_date("known_at"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(F.max("_row").alias("_row")).select(*keys, "_day", F.max("_row").over(earlier).alias("_before"))
    so_far = Window.partitionBy(*keys, "_day").orderBy("known_at").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumn("_so_far", F.max("_row").over(so_far)).join(days, [*keys, "_day"])
    return running.select(*keys, "known_at", F.greatest("_so_far", "_before").alias("current"))


def asof_known_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, event: str = "event_timestamp",
                    written: str = "created_at", values: Sequence[str] = FEATURE_COLUMNS, found_ts: str = "feature_timestamp") -> DataFrame:
    """For every left row, the newest right row of the same keys that had happened and was written by ``left_ts``.

    ``asof_join`` asks which row is valid for a moment; this join asks which one a reader could have
    seen at that moment, so a row that was written late does not count before its write time. Adds
    ``found_ts``, the event time of the row, and ``values``, all null without any such row. The
    row is not dropped for its age.
    """
    history = known_history(right, keys, event, written, values).withColumn("_order", F.lit(0))
    joined = asof_join(left, history, keys, left_ts, "known_at", ["current"], None, ("_order",), found_ts="_known_at")
    return joined.select(*left.columns, F.col(f"current.{event}").alias(found_ts), *[F.col(f"current.{v}").alias(v) for v in values])


def merchant_history(transactions: DataFrame, key: str = "merchant_category") -> DataFrame:
    """Feature snapshots per category and UTC date on which any of its transactions became known.

    ``transactions`` are distinct. One is known from the later of its event and its arrival, and a
    snapshot covers all that were known before its date ended, so transactions that arrive late change no
    earlier snapshot. The running sums see one row per category and date.
    """
    amount = nan_to_null("amount")
    day = F.to_date(F.greatest("event_timestamp", "ingested_at"))
    daily = transactions.filter(F.col(key).isNotNull()).groupBy(key, day.alias("day")).agg(
        F.sum(amount).alias("amount"), F.count(amount).alias("amounts"), F.sum(F.col("is_fraud").cast("long")).alias("frauds"), F.count("is_fraud").alias("rows"))
    so_far = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.sum(name).over(so_far)
    return daily.select(
        key, "day", F.date_add("day", 1).cast("timestamp").alias("event_timestamp"), F.try_divide(total("amount"), total("amounts")).cast("float").alias("avg_amount"),
        total("amounts").alias("transaction_count"), F.try_divide(total("frauds"), total("rows")).cast("float").alias("fraud_rate"))


#: Name and length in seconds of the windows of an entity's recent activity.
ACTIVITY_WINDOWS = {"1h": 3_600, "24h": 86_400, "7d": 604_800}


# Kinds of change to an entity's running totals, in their order within one moment: an event joins all windows but the first
# 0, 1 or 2, it leaves one window, or it asks for the totals, which hold itself (_ASKS_OWN) or not.
_LEAVES, _ASKS, _ASKS_OWN = 10, 20, 21


def _exact(value: str) -> Column:
    """Decimals add up and cancel out exactly."""
    return F.col(value).cast("decimal(38,16)")


def _activity_change(window: int, one: Column) -> Column:
    """What a change adds to the total of one window."""
    return F.when(F.col("_kind") <= window, one).when(F.col("_kind") == _LEAVES + window, -one).otherwise(F.lit(0))


def _activity() -> dict[str, Column]:
    return {f"{kind}_{name}": _activity_change(i, one) for i, name in enumerate(ACTIVITY_WINDOWS)
            for kind, one in (("tx", F.lit(1).cast("long")), ("amount", _exact("_value")))}


def _activity_changes(events: DataFrame, key: str, id_: str, ts: str, arrived: str, amount: str) -> DataFrame:
    """The moments at which each event joins or leaves the windows of its key, and its own question."""
    at = F.unix_micros(ts)
    known = F.greatest(at, F.unix_micros(arrived))
    ends = [at + F.lit(w * 1_000_000) for w in ACTIVITY_WINDOWS.values()]
    change = lambda moment, kind: F.struct(moment.alias("_t"), kind.cast("int").alias("_kind"))
    # An event that arrives after a window has passed never joins it.
    missed = sum((F.when(known > end, 1).otherwise(0) for end in ends), F.lit(0))
    moves = [change(at, F.when(known == at, _ASKS_OWN).otherwise(_ASKS)), F.when(known <= ends[-1], change(known, missed))]
    moves += [F.when(known <= end, change(end + 1, F.lit(_LEAVES + i))) for i, end in enumerate(ends)]
    value = F.coalesce(nan_to_null(amount), F.lit(0.0)).alias("_value")
    return events.select(id_, key, value, F.explode(F.array_compact(F.array(*moves))).alias("_c")).select(id_, key, "_value", "_c.*")


def _activity_totals(moves: DataFrame, part: Sequence[str]) -> DataFrame:
    """The running totals of each part at the moments that events ask for."""
    so_far = Window.partitionBy(*part).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    # Sorted before the totals' columns are added, so that the sort holds short rows.
    ordered = moves.sortWithinPartitions(*part, "_t", "_kind")
    return ordered.select("*", *[F.sum(change).over(so_far).alias(n) for n, change in _activity().items()]).filter(F.col("_kind") >= _ASKS)


def recent_activity(events: DataFrame, key: str, id_: str, ts: str = "event_timestamp", arrived: str = "ingested_at", amount: str = "amount",
                    target_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """How many other events of the same key lie in the windows before each event, and their amounts, as known at that moment.

    ``events`` are distinct. An event that happened at e and was known from k on lies in the window of length w of
    every moment from k to e + w. So it adds itself at k and takes itself away after e + w, and one
    running total over time answers all events of a key, without pairing any two. Each event is sent once to
    the task of its key, which derives these changes. Keys with more than ``target_rows`` events are cut
    into time buckets, whose totals start from the sums of the buckets before.

    Returns ``id_``, ``key``, ``ts``, and tx_<window> and amount_<window> for each window.
    """
    base, names = 3600 * 1_000_000, list(_activity())
    events = events.filter(F.col(key).isNotNull()).select(id_, key, ts, arrived, amount)
    widths = hot_key_widths(events, [key], ts, base, target_rows)
    rest = events
    if widths is not None:
        hot = widths.select(F.col(f"_wk_{key}").alias(key))
        rest = events.join(hot, key, "left_anti")
    moves = _activity_changes(rest.repartition(key), key, id_, ts, arrived, amount)
    totals = _activity_totals(moves, [key])
    if widths is not None:
        moves = _with_width(_activity_changes(events.join(hot, key, "left_semi"), key, id_, ts, arrived, amount), widths, [key])
        moves = moves.withColumn("_b", F.floor(F.col("_t") / F.col("_w")).cast("long")).drop("_w")
        earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        sums = moves.groupBy(key, "_b").agg(*[F.sum(change).alias(n) for n, change in _activity().items()])
        before = sums.select(key, "_b", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names])
        cut = _activity_totals(moves.repartition(key, "_b"), [key, "_b"]).join(before, [key, "_b"])
        totals = totals.unionByName(cut.select(id_, key, "_t", "_kind", "_value", *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in names]))
    # An event that was known when it happened is in its own windows.
    own = {"tx": F.when(F.col("_kind") == _ASKS_OWN, 1).otherwise(0), "amount": F.when(F.col("_kind") == _ASKS_OWN, _exact("_value")).otherwise(F.lit(0))}
    return totals.select(id_, key, F.timestamp_micros("_t").alias(ts), *[
        (F.col(n) - own[n.split("_")[0]]).cast("long" if n.startswith("tx") else "double").alias(n) for n in names])
