"""Small input rows built by the tests, in the feeds' staging form."""

from __future__ import annotations

import datetime as dt

LISTING_DDL = (
    "load_date date, row_num bigint, id bigint, name string, host_id bigint, host_name string, "
    "neighbourhood_group string, neighbourhood string, latitude double, longitude double, room_type string, "
    "price string, minimum_nights int, number_of_reviews int, last_review string, reviews_per_month double, "
    "calculated_host_listings_count int, availability_365 int, number_of_reviews_ltm int, license string"
)
REVIEW_DDL = "load_date date, listing_id bigint, date string"

FIELDS = [f.split()[0] for f in LISTING_DDL.split(", ")]

D1 = dt.date(2025, 1, 1)


def listing(**kw):
    row = {f: None for f in FIELDS}
    row.update({"load_date": D1, "row_num": 1, "id": 1, "host_id": 100, "room_type": "Private room",
                "neighbourhood": "N", "neighbourhood_group": "G"})
    row.update(kw)
    return tuple(row[f] for f in FIELDS)


def listings_df(spark, rows):
    return spark.createDataFrame([listing(**r) for r in rows], LISTING_DDL)


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, REVIEW_DDL)
