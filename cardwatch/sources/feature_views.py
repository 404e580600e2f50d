"""Feature views: which table holds an entity's features, keyed how, stamped when, valid how long."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.tables import read_table

FEATURES = ("avg_amount", "transaction_count", "fraud_rate")


@dataclass(frozen=True, eq=False)
class FeatureView:
    """A timestamped feature table: entity keys, the time column, feature names, TTL and fallback values.

    A view is read from the table of its own name unless ``table`` names another.
    """

    name: str
    keys: tuple[str, ...]
    features: tuple[str, ...] = FEATURES
    ts: str = "event_timestamp"
    written: str = "created_at"
    ttl: timedelta = timedelta(days=7)
    defaults: dict = field(default_factory=lambda: {"avg_amount": 100.0, "transaction_count": 0, "fraud_rate": 0.05})
    table: str | None = None


MERCHANT_VIEW = FeatureView("merchant_features", ("merchant_category",))
ACCOUNT_VIEW = FeatureView("account_features", ("account_id",))
#: The views that a training set can ask for by name.
VIEWS = [FeatureView("merchant_stats", ("merchant_category",), table="merchant_features"), FeatureView("account_stats", ("account_id",), table="account_features")]


def feature_scan(spark: SparkSession, folder: str, view: FeatureView, features: Sequence[str] | None = None) -> DataFrame:
    """A view's keys, time, write time and the requested features.

    Features may be named plainly or as ``view:feature``; a name of another
    view or an unknown feature is an error.
    """
    wanted = []
    for f in features or view.features:
        owner, _, name = f.rpartition(":")
        if owner and owner != view.name:
            raise ValueError(f"{f!r} does not belong to view {view.name!r}")
        if name not in view.features:
            raise ValueError(f"view {view.name!r} has no feature {name!r}")
        wanted.append(name)
    return read_table(spark, folder, view.table or view.name).select(*view.keys, view.ts, view.written, *wanted)


def features_by_view(names: Sequence[str], views: Sequence[FeatureView] = VIEWS) -> dict[FeatureView, list[str]]:
    """Requested ``view:feature`` names by view, in the order asked for; an unknown view or feature is an error."""
    known, found = {view.name: view for view in views}, {}
    for name in names:
        owner, _, feature = name.partition(":")
        if owner not in known:
            raise ValueError(f"{name!r} names no known view; there are {sorted(known)}")
        if feature not in known[owner].features:
            raise ValueError(f"view {owner!r} has no feature {feature!r}")
        found.setdefault(owner, []).append(feature)
    return {known[owner]: list(dict.fromkeys(features)) for owner, features in found.items()}
