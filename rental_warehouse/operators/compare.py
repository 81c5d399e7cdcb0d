"""Differences between two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each different row that one table holds more often than the other, with ``rows_before`` and ``rows_after``.

    Both tables have the same columns. NULL equals NULL and NaN equals NaN. Rows are
    counted before the shuffle, so one content repeated very often costs no more than another.
    """
    columns, one, none = before.columns, F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = before.select(*columns, one.alias("_before"), none.alias("_after")).union(
        after.select(*columns, none.alias("_before"), one.alias("_after")))
    return both.groupBy(*columns).agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after")).where(
        "rows_before <> rows_after")


def difference_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows went and came (``rows_removed``, ``rows_added``)."""
    change = F.col("rows_after") - F.col("rows_before")
    none = F.lit(0).cast("bigint")
    return row_differences(before, after).agg(
        F.coalesce(F.sum(F.greatest(-change, none)), none).alias("rows_removed"),
        F.coalesce(F.sum(F.greatest(change, none)), none).alias("rows_added"))
