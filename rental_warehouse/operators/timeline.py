"""Joins in time: states as of a date, and periods that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_state_as_of(events: DataFrame, states: DataFrame, key: str, event_date: str, state_date: str) -> DataFrame:
    """Each event with the columns of its key's latest state on or before its date, null if there is none.

    ``events`` should have few rows for each key and date, and ``states`` one: then the
    rows of a key follow the number of dates, however busy it is. Both
    go through one sort by key and date, so no event is paired with more than one state.
    """
    values = [c for c in states.columns if c != key]
    rows = events.select(key, F.col(event_date).alias("_date"), F.lit(1).alias("_kind"), F.struct(*events.columns).alias("_event"),
                         F.lit(None).cast(states.select(F.struct(*values)).schema[0].dataType).alias("_state")).unionByName(
        states.select(key, F.col(state_date).alias("_date"), F.lit(0).alias("_kind"), F.struct(*values).alias("_state")),
        allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("_date", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_kind = 1")
    return filled.select("_event.*", *[F.col(f"_state.{c}").alias(c) for c in values])


def overlapping(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The common part of each pair of periods of a key.

    Both sides have ``valid_from`` and ``valid_to`` (null while it goes on); a period
    does not include its end, so periods that only touch have nothing in common.
    """
    def ends_after(end: Column, start: Column) -> Column:
        return end.isNull() | (end > start)

    other = right.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    met = left.join(other, key).where(ends_after(F.col("valid_to"), F.col("_from")) & ends_after(F.col("_to"), F.col("valid_from")))
    return met.withColumns({"valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}).drop("_from", "_to")


def price_at_review(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Each stored review with the price that its listing had when it was written.

    ``reviews`` has ``listing_id``, ``review_date`` and ``added``, how many reviews of that
    day a load added. ``prices`` has ``listing_id``, ``snapshot_date`` and ``price`` for each load that held
    the listing. The latest load on or before the review's day counts, even if it has no price.
    """
    days = reviews.select("listing_id", "review_date", F.col("added").cast("int").alias("copies"))
    priced = with_state_as_of(days, prices, "listing_id", "review_date", "snapshot_date")
    return priced.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("listing_id", "review_date", "snapshot_date", "price")


def listing_timeline(batches: DataFrame, listing_versions: DataFrame, host_versions: DataFrame) -> DataFrame:
    """The longest periods in which a listing's version, host and host version all stay the same."""
    by_load = Window.partitionBy("listing_id").orderBy("valid_from")
    hosts = batches.select(F.col("id").alias("listing_id"), "host_id", F.col("load_date").cast("timestamp_ntz").alias("valid_from")).withColumn(
        "_same", F.coalesce(F.lag("host_id").over(by_load) == F.col("host_id"), F.lit(False))).where("NOT _same").select(
        "listing_id", "host_id", "valid_from", F.lead("valid_from").over(by_load).alias("valid_to"))

    def periods(versions: DataFrame, key: str, prefix: str, name: str) -> DataFrame:
        return versions.select(key, F.col("version").alias(f"{prefix}_version"), name,
                               F.col("effective_from").alias("valid_from"), F.col("effective_to").alias("valid_to"))

    held = overlapping(hosts, periods(host_versions, "host_id", "host", "host_name"), "host_id")
    return overlapping(held, periods(listing_versions, "listing_id", "listing", "name"), "listing_id").select(
        "listing_id", "valid_from", "valid_to", "listing_version", "name", "host_id", "host_version", "host_name")
