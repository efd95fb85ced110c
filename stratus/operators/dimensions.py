"""Maintaining the city and condition dimensions from a batch of observations.

Arrival order is the request sequence ``seq``.  "Latest" and "first" per key are
``max_by`` / ``min_by`` aggregates, which combine map-side, so a city polled far
more often than the rest does not pile up in one task.  Condition triples compare
bytewise with NULLs equal (null-safe equi-joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.keys import assign_dense_ids, max_key
from stratus.schemas import CITY_COLUMNS, CONDITION_COLUMNS

_CITY_ATTRS = ["city_name", "country", "latitude", "longitude"]
_TRIPLE = ["main", "description", "icon"]


def _city_attributes(obs: DataFrame, pick) -> DataFrame:
    chosen = pick(F.struct(*_CITY_ATTRS), F.col("seq")).alias("c")
    return obs.groupBy("city_id").agg(chosen).select("city_id", "c.*")


def latest_city_attributes(obs: DataFrame) -> DataFrame:
    """Per city id, the attributes of its highest-seq observation."""
    return _city_attributes(obs, F.max_by)


def first_city_attributes(obs: DataFrame) -> DataFrame:
    """Per city id, the attributes of its lowest-seq observation."""
    return _city_attributes(obs, F.min_by)


def upsert_cities(current: DataFrame, obs: DataFrame) -> DataFrame:
    """Last write wins: each observed city takes every attribute of its latest
    observation, NULLs included; other stored cities are unchanged.  ``obs`` is read once."""
    latest = latest_city_attributes(obs).select("city_id", F.struct(*_CITY_ATTRS).alias("_latest"))
    merged = current.join(latest, "city_id", "full_outer")
    observed = F.col("_latest").isNotNull()
    return merged.select("city_id", *[
        F.when(observed, F.col(f"_latest.{a}")).otherwise(F.col(a)).alias(a) for a in _CITY_ATTRS
    ]).select(*CITY_COLUMNS)


def insert_ignore_cities(current: DataFrame, obs: DataFrame) -> DataFrame:
    """First write wins: cities not yet stored are added from their first
    observation; stored cities never change."""
    new = first_city_attributes(obs).join(current.select("city_id"), "city_id", "left_anti")
    return current.select(*CITY_COLUMNS).unionByName(new.select(*CITY_COLUMNS))


def city_attribute_changes(current: DataFrame, obs: DataFrame) -> DataFrame:
    """Stored cities whose name, country or coordinates the latest observation would change.

    Columns: city_id, old_city_name, new_city_name, old_country, new_country,
    coordinates_changed.
    """
    new = latest_city_attributes(obs).select(
        "city_id", *[F.col(a).alias(f"new_{a}") for a in _CITY_ATTRS]
    )
    old = current.select("city_id", *[F.col(a).alias(f"old_{a}") for a in _CITY_ATTRS])
    same = {a: F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}")) for a in _CITY_ATTRS}
    moved = ~(same["latitude"] & same["longitude"])
    return (
        old.join(new, "city_id")
        .where(~(same["city_name"] & same["country"]) | moved)
        .select(
            "city_id", "old_city_name", "new_city_name", "old_country", "new_country",
            moved.alias("coordinates_changed"),
        )
    )


def _null_safe_triple_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (main, description, icon) with NULLs equal; ``right``'s triple columns
    are dropped from the result."""
    r = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in _TRIPLE else F.col(c) for c in right.columns]
    )
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in _TRIPLE]
    joined = left.join(r, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in _TRIPLE])


def canonical_conditions(conditions: DataFrame) -> DataFrame:
    """One row per distinct triple with its lowest condition_id and how many rows carry it.

    Columns: condition_id, main, description, icon, merged_count.
    """
    return conditions.groupBy(*_TRIPLE).agg(
        F.min("condition_id").alias("condition_id"),
        F.count(F.lit(1)).alias("merged_count"),
    ).select("condition_id", *_TRIPLE, "merged_count")


def new_conditions(current: DataFrame, obs: DataFrame) -> DataFrame:
    """Triples seen in ``obs`` but not stored, numbered after the stored maximum in
    the order of each triple's first ``seq``.  Columns: condition_id, main,
    description, icon."""
    triples = obs.groupBy(*_TRIPLE).agg(F.min("seq").alias("first_seq"))
    unseen = _null_safe_triple_join(triples, current.select(*_TRIPLE), "left_anti")
    numbered = assign_dense_ids(
        unseen, "first_seq", "condition_id", start=max_key(current, "condition_id")
    )
    return numbered.select(*CONDITION_COLUMNS)


def get_or_create_conditions(current: DataFrame, obs: DataFrame) -> DataFrame:
    """The condition table after adding unseen triples; stored rows never change."""
    return current.select(*CONDITION_COLUMNS).unionByName(new_conditions(current, obs))


def lookup_condition_ids(obs: DataFrame, conditions: DataFrame) -> DataFrame:
    """``obs`` with ``condition_id``: the lowest stored id of an equal triple, else NULL."""
    ids = conditions.groupBy(*_TRIPLE).agg(F.min("condition_id").alias("condition_id"))
    return _null_safe_triple_join(obs, ids, "left")


def consolidate_conditions(conditions: DataFrame) -> DataFrame:
    """One row per distinct triple, keeping its lowest id.

    Columns: condition_id, main, description, icon, merged_count.
    """
    return canonical_conditions(conditions)


def repoint_condition_ids(records: DataFrame, conditions: DataFrame) -> DataFrame:
    """Records with ``condition_id`` moved to the surviving id of its triple.

    Ids absent from ``conditions`` (and NULLs) are left as they are.
    """
    survivors = canonical_conditions(conditions).select(
        F.col("condition_id").alias("_survivor"), *_TRIPLE
    )
    mapping = _null_safe_triple_join(
        conditions.select("condition_id", *_TRIPLE), survivors, "inner"
    ).select(F.col("condition_id").alias("_old"), "_survivor")
    cols = [c for c in records.columns]
    joined = records.join(mapping, records["condition_id"] == mapping["_old"], "left")
    return joined.select(
        *[
            F.coalesce("_survivor", "condition_id").alias("condition_id")
            if c == "condition_id" else F.col(c)
            for c in cols
        ]
    )
