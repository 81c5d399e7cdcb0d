"""Alerts for busy listings that stop drawing reviews.

Review files arrive in a folder for each load date. The stream tells which dates have
news; each of them is then worked through in order, over all files of its folder. What
is known of each listing lies in a small table that every load writes anew, into the
one of two places that does not hold the state before it. So a load that is repeated
after a stop starts from the same state and gives the same alerts, also for listings
that it brings no rows of.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_warehouse.operators.cleaning import clean_reviews
from rental_warehouse.sources.store import path_exists
from rental_warehouse.streaming.reviews import REVIEW_SCHEMA, review_file_stream

STATE_SCHEMA = "listing_id bigint, days array<date>, alerted date, load_date date"
ALERT_SCHEMA = "listing_id bigint, last_review date, alerted_on date, review_days int"


def next_state(state: DataFrame, reviews: DataFrame, load_date: dt.date, window_days: int) -> DataFrame:
    """Each listing's days with reviews, of the ``window_days`` up to its latest one, after a load."""
    new = clean_reviews(reviews).where("listing_id IS NOT NULL AND review_date IS NOT NULL").groupBy("listing_id").agg(
        F.collect_set("review_date").alias("new"))
    none = F.array().cast("array<date>")
    days = F.array_union(F.coalesce("days", none), F.coalesce("new", none))
    return state.join(new, "listing_id", "full").select("listing_id", days.alias("days"), "alerted").select(
        "listing_id", F.filter("days", lambda d: d > F.date_sub(F.array_max("days"), window_days)).alias("days"),
        "alerted", F.lit(load_date).alias("load_date"))


def run_quiet_listing_alerts(spark: SparkSession, drop_dir: str, state_dir: str, quiet_days: int = 30,
                             window_days: int = 90, least_days: int = 5) -> DataFrame:
    """Work through the loads that have arrived since the last run; returns all alerts so far.

    A listing is quiet when its latest review is ``quiet_days`` old on the day of a load,
    and was busy if the ``window_days`` up to that review have at least ``least_days`` days with
    reviews. It gets one alert for each latest review. Loads arrive in the order of their dates.
    """
    def places() -> dict[str, dt.date | None]:
        """The load that each place holds the state of."""
        held = {}
        for path in (f"{state_dir}/state-a", f"{state_dir}/state-b"):
            row = spark.read.schema(STATE_SCHEMA).parquet(path).select("load_date").first() if path_exists(spark, path) else None
            held[path] = row[0] if row else None
        return held

    def per_batch(df: DataFrame, batch_id: int) -> None:
        for (day,) in df.select("load_date").distinct().orderBy("load_date").collect():  # one small row for each load
            earlier = {path: d for path, d in places().items() if d is not None and d < day}
            before = max(earlier, key=earlier.get, default=None)
            state = spark.read.schema(STATE_SCHEMA).parquet(before) if before else spark.createDataFrame([], STATE_SCHEMA)
            reviews = spark.read.schema(REVIEW_SCHEMA).parquet(f"{drop_dir}/{day}")
            last = F.array_max("days")
            alert = (last <= F.lit(day - dt.timedelta(days=quiet_days))) & (F.size("days") >= least_days) & ~last.eqNullSafe(F.col("alerted"))
            after = next_state(state, reviews, day, window_days).withColumn("alerted", F.when(alert, last).otherwise(F.col("alerted")))
            place = next(path for path in (f"{state_dir}/state-a", f"{state_dir}/state-b") if path != before)
            after.write.mode("overwrite").parquet(place)
            # Alerts come from the written state: those of this load are the ones that the state before did not have.
            known = state.select("listing_id", F.col("alerted").alias("known"))
            new = spark.read.schema(STATE_SCHEMA).parquet(place).where("alerted IS NOT NULL").join(known, "listing_id", "left").where(
                ~F.col("alerted").eqNullSafe(F.col("known")))
            new.select("listing_id", F.col("alerted").alias("last_review"), F.lit(day).alias("alerted_on"), F.size("days").alias("review_days")).write.mode(
                "overwrite").parquet(f"{state_dir}/alerts/load={day}")

    (review_file_stream(spark, drop_dir).writeStream.foreachBatch(per_batch)
     .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    if not path_exists(spark, f"{state_dir}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{state_dir}/alerts").select("listing_id", "last_review", "alerted_on", "review_days")
