"""Daily loads driven by arriving listing files.

Files arrive in a folder for each load date. Each micro-batch loads the dates of which
listings files arrived, together with the review files of the same dates, and opens no
other files. The warehouse's commit log decides what is
done: a replayed batch reruns the newest committed load (which is idempotent) and
an older one is left out, so a job stopped at any point restarts from its
checkpoint and ends with the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from rental_warehouse.plans.warehouse import LISTING_STAGING_COLUMNS, Warehouse
from rental_warehouse.sources.store import path_exists
from rental_warehouse.streaming.reviews import REVIEW_SCHEMA

log = logging.getLogger(__name__)

LISTING_SCHEMA = (
    "load_date date, row_num bigint, id bigint, name string, host_id bigint, host_name string, "
    "neighbourhood_group string, neighbourhood string, latitude double, longitude double, room_type string, "
    "price string, minimum_nights int, number_of_reviews int, last_review string, reviews_per_month double, "
    "calculated_host_listings_count int, availability_365 int, number_of_reviews_ltm int, license string"
)


def run_incremental_load(spark: SparkSession, listings_drop: str, reviews_drop: str, warehouse: Warehouse,
                         checkpoint: str) -> None:
    """Load every day of which listings files have arrived since the last run, in the order of load dates.

    Runs until the files present are consumed (``availableNow``); call again
    when more files have arrived, with the same checkpoint. A day that arrives in
    several files is loaded from all of them. A day older than the newest
    committed load cannot be loaded any more: it is logged and listed in the
    warehouse's ``rejected_loads``, and the stream goes on; ``Warehouse.add_missed_load``
    adds it at its place.
    """
    def delivered(drop: str, schema: str, day: dt.date) -> DataFrame:
        folder = f"{drop}/{day}"
        return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # One small row per load date in this batch.
        for (d,) in df.select("load_date").distinct().orderBy("load_date").collect():
            runs = warehouse.store.runs()
            if runs and d < max(runs):
                log.warning("load %s arrived after load %s and is left out", d, max(runs))
                spark.createDataFrame([(d, batch_id)], "load_date date, batch_id bigint").write.mode("append").parquet(
                    warehouse.store.path("rejected_loads"))
                continue
            warehouse.load(delivered(listings_drop, LISTING_SCHEMA, d).select(*LISTING_STAGING_COLUMNS), delivered(reviews_drop, REVIEW_SCHEMA, d), d)

    stream = spark.readStream.schema(LISTING_SCHEMA).option("recursiveFileLookup", "true").parquet(listings_drop)
    (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
