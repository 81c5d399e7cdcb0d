"""Type 2 slowly changing dimensions, built set-based.

A dimension's history follows from the sequence of a key's appearances in the
loads: a version opens at the first appearance and whenever a tracked
attribute differs from the version in force. Because the comparison can carry
a tolerance (coordinates), it is not transitive, so the history is a fold over
each key's appearances rather than a ``lag``. The fold is Spark's
``aggregate`` higher-order function over the key's appearances sorted by time:
one shuffle by key, JVM-side, and each group holds at most one element per
load, however large the load.

A history can go on from versions that are stored already: each key's version in
force is one more appearance, with its number. So one day, many days at once and days
in the middle of a history all follow the same rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT = "text"
COORD = "coord"


@dataclass(frozen=True)
class TrackedAttribute:
    """An attribute whose change opens a new version.

    ``text`` compares case-sensitively with NULL equal to empty text;
    ``coord`` treats two NULLs as equal, two values as equal when they differ
    by less than ``tolerance``, and NULL against a value as a change.
    """

    name: str
    rule: str = TEXT
    tolerance: float = 1e-9


def attribute_differs(attr: TrackedAttribute, old: Column, new: Column) -> Column:
    if attr.rule == TEXT:
        return F.coalesce(old, F.lit("")) != F.coalesce(new, F.lit(""))
    both_null = old.isNull() & new.isNull()
    close = old.isNotNull() & new.isNotNull() & (F.abs(old - new) < F.lit(attr.tolerance))
    return ~(both_null | close)


def _changed_names(tracked: Sequence[TrackedAttribute], old: Column, new: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(attribute_differs(a, old[a.name], new[a.name]), F.lit(a.name)) for a in tracked])
    )


def fold_history(appearances: DataFrame, key: Sequence[str], tracked: Sequence[TrackedAttribute],
                 time_col: str = "effective_at") -> DataFrame:
    """Per key: the versions that its appearances open, and the times of all appearances.

    ``appearances`` holds one row per (key, time) with the tracked attributes. In a
    column ``version``, if there is one, rows of versions stored before have their
    number; it is null elsewhere. A key's history goes on from the last of them, and
    keys that have no other rows are left out.
    Returns one row per key with ``versions`` (array of struct(t, attributes,
    changed), where ``changed`` names what differs from the version before) and
    ``times``. The fold carries nothing but the versions, so an appearance that
    changes nothing costs one comparison however long the history is.
    """
    names = [a.name for a in tracked]
    elem = F.struct(F.col(time_col).alias("t"), *[F.col(n) for n in names])
    apps = F.array_sort(F.collect_list(elem)).alias("_apps")
    if "version" in appearances.columns:
        stored = F.col("version").isNotNull()
        grouped = appearances.groupBy(*key).agg(
            apps, F.coalesce(F.max("version"), F.lit(1)).cast("int").alias("first_version"),
            F.max(F.when(stored, F.col(time_col))).alias("_since"), F.count_if(~stored).alias("_new"),
        ).where("_new > 0").withColumn("_apps", F.filter("_apps", lambda x: F.col("_since").isNull() | (x["t"] >= F.col("_since"))))
    else:
        grouped = appearances.groupBy(*key).agg(apps, F.lit(1).alias("first_version"))
    nothing = F.array().cast("array<string>")

    def version(x: Column, changed: Column) -> Column:
        return F.struct(x["t"].alias("t"), *[x[n].alias(n) for n in names], changed.alias("changed"))

    def step(versions: Column, x: Column) -> Column:
        first = F.size(versions) == 0
        diffs = F.when(first, nothing).otherwise(_changed_names(tracked, F.try_element_at(versions, F.lit(-1)), x))
        return F.when(first | (F.size(diffs) > 0), F.concat(versions, F.array(version(x, diffs)))).otherwise(versions)

    none = F.filter(F.transform("_apps", lambda x: version(x, nothing)), lambda x: F.lit(False))
    return grouped.select(*key, "first_version", F.aggregate("_apps", none, step).alias("versions"), F.transform("_apps", lambda x: x["t"]).alias("times"))


def versions_table(history: DataFrame, key: Sequence[str], tracked: Sequence[TrackedAttribute]) -> DataFrame:
    """One row per (key, version) with validity ``[effective_from, effective_to)``."""
    names = [a.name for a in tracked]
    with_next = history.select(
        *key,
        F.transform(
            "versions",
            lambda v, i: F.struct(
                (i + F.col("first_version")).cast("int").alias("version"),
                v.alias("v"),
                F.try_element_at(F.col("versions"), i + 2)["t"].alias("next_t"),
            ),
        ).alias("_vs"),
    )
    ex = with_next.select(*key, F.explode("_vs").alias("_x"))
    return ex.select(
        *key,
        F.col("_x.version").alias("version"),
        *[F.col(f"_x.v.{n}").alias(n) for n in names],
        F.col("_x.v.t").alias("effective_from"),
        F.col("_x.next_t").alias("effective_to"),
        F.col("_x.next_t").isNull().alias("is_current"),
    )


def events_table(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per (key, appearance) with its change label and the version in force after it.

    ``change`` is ``new``, ``changed`` or ``unchanged`` against the version in
    force before.
    """
    opened = F.map_from_entries(F.transform("versions", lambda v, i: F.struct(
        v["t"], F.struct((i + F.col("first_version")).cast("int").alias("version"), v["changed"].alias("changed")))))
    rows = history.select(*key, opened.alias("_opened"), "times").select(*key, F.explode(F.transform(
        "times", lambda t: F.struct(t.alias("t"), F.try_element_at(F.col("_opened"), t).alias("opened")))).alias("_e"))
    so_far = Window.partitionBy(*key).orderBy("_e.t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    version = F.col("_e.opened.version")
    return rows.select(
        *key,
        F.col("_e.t").alias("effective_at"),
        F.when(version.isNull(), "unchanged").when(version == 1, "new").otherwise("changed").alias("change"),
        F.coalesce("_e.opened.changed", F.array().cast("array<string>")).alias("changed_attributes"),
        F.max(version).over(so_far).alias("version"),
    )


def versions_in_force(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per (key, appearance) with the ``version`` in force after it. Needs no shuffle."""
    def version(t: Column) -> Column:
        return F.size(F.filter("versions", lambda v: v["t"] <= t)) + F.col("first_version") - 1

    return history.select(*key, F.explode(F.transform(
        "times", lambda t: F.struct(t.alias("effective_at"), version(t).cast("int").alias("version")))).alias("_e")).select(*key, "_e.*")


def insert_only(appearances: DataFrame, key: Sequence[str], time_col: str = "effective_at") -> DataFrame:
    """A dimension whose rows are never closed: each key once, from its first appearance."""
    first = appearances.groupBy(*key).agg(F.min(time_col).alias("effective_from"))
    return first.select(
        *key,
        F.lit(1).alias("version"),
        "effective_from",
        F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def as_of(versions: DataFrame, t: Column) -> DataFrame:
    """Rows valid at moment ``t``: ``effective_from <= t < effective_to`` (open end when current)."""
    return versions.where(
        (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t))
    )


def integrity_audit(versions: DataFrame, key: Sequence[str], dimension: str) -> DataFrame:
    """Keys breaking each SCD2 invariant: one current row, no overlap, no gap,
    valid intervals and versions numbered 1..n without repeats."""
    w = Window.partitionBy(*key).orderBy("effective_from", "version")
    wv = Window.partitionBy(*key).orderBy("version")
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    rows = versions.select(
        *key, "version", "effective_from", "effective_to", "is_current",
        F.lead("effective_from").over(w).alias("_next_from_by_time"),
        F.lead("effective_from").over(wv).alias("_next_from_by_version"),
    )
    per_row = rows.select(
        *key,
        F.col("version"),
        F.coalesce(F.col("is_current"), F.lit(False)).alias("_cur"),
        (F.col("_next_from_by_time").isNotNull() & (F.col("_next_from_by_time") < F.coalesce("effective_to", far))).alias("_overlap"),
        (F.col("effective_to").isNotNull() & ~F.coalesce(F.col("effective_to") == F.col("_next_from_by_version"), F.lit(False))).alias("_gap"),
        (~(
            (F.col("effective_to").isNull() == F.coalesce(F.col("is_current"), F.lit(False)))
            & (F.col("effective_to").isNull() | (F.col("effective_from") < F.col("effective_to")))
        )).alias("_invalid"),
    )
    per_key = per_row.groupBy(*key).agg(
        (F.count_if("_cur") != 1).alias("one_current"),
        F.bool_or("_overlap").alias("no_overlap"),
        F.bool_or("_gap").alias("no_gap"),
        F.bool_or("_invalid").alias("valid_interval"),
        (~((F.count(F.lit(1)) == F.count_distinct("version")) & (F.min("version") == 1)
           & (F.max("version") == F.count(F.lit(1))))).alias("unique_version"),
    )
    rules = ["one_current", "no_overlap", "no_gap", "valid_interval", "unique_version"]
    counts = per_key.agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules
    ])).alias("_r"))
    return stacked.select(F.lit(dimension).alias("dimension"), "_r.rule", "_r.violations")
