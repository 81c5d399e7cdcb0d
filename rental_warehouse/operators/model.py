"""Nightly price model learned from listing attributes.

Within a (neighbourhood, room type) segment the other listing attributes carry
next to no price signal, so the model concentrates on estimating each
segment's price level well: a robust additive model of log price,
``overall + neighbourhood effect + room type effect``, fitted by median polish,
blended with the segment's own training median in proportion to the segment's
size. Small or unseen segments borrow strength from their neighbourhood and
room type; large segments keep their own level.

Training prices are first counted by neighbourhood, room type and price. Every round
works on those counts, whose number follows from the prices that occur, not from the
number of listings; the effect tables are checkpointed so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NB = "_nb"  # neighbourhood with NULL as its own value, usable as a join key
_NULL_KEY = "\u0000"
#: Log prices are told apart to a tenth of a per cent, so a median reads some 16,000 levels at most.
_DIGITS = 3


def _rows(batch: DataFrame, holdout_modulus: int) -> DataFrame:
    return batch.where((F.col("price_clean") > 0) & (F.col("price_clean") <= 100000)).select(
        F.col("id").alias("listing_id"),
        F.coalesce(F.col("neighbourhood"), F.lit(_NULL_KEY)).alias(_NB),
        "room_type",
        F.col("price_clean").cast("double").alias("price"),
        ((F.col("id") % holdout_modulus) == 0).alias("held_out"),
    )


def _median(col, accuracy: int = 10000):
    return F.percentile_approx(col, 0.5, accuracy)


def _medians(counts: DataFrame, value: Column, *keys: str) -> DataFrame:
    """The ``median`` of a value for each key, over rows that stand for ``_n`` listings each.

    Equal levels are added up before the shuffle.
    """
    return counts.groupBy(*keys).agg(F.percentile(F.round(value, _DIGITS), 0.5, F.col("_n")).alias("median"))


def price_model(batch: DataFrame, holdout_modulus: int = 5, rounds: int = 8, prior_weight: float = 5.0) -> DataFrame:
    """Predicted nightly price for every listing priced in (0, 100000].

    Listings whose id is divisible by ``holdout_modulus`` are held out and
    never used in fitting. ``prior_weight`` is the segment size at which the
    segment's own median and the additive model weigh equally.
    """
    from rental_warehouse.session import shared_dir

    shared_dir(batch.sparkSession)  # effect tables are checkpointed to the shared folder
    rows = _rows(batch, holdout_modulus)
    counts = rows.where(~F.col("held_out")).groupBy(_NB, "room_type", F.round(F.log("price"), _DIGITS).alias("_l")).agg(
        F.count(F.lit(1)).alias("_n")).checkpoint()
    overall = F.lit(_medians(counts, F.col("_l")).first()["median"]).cast("double")

    b = counts.select("room_type").distinct().withColumn("_b", F.lit(0.0))
    for _ in range(rounds):
        a = _medians(counts.join(b, "room_type"), F.col("_l") - overall - F.col("_b"), _NB).withColumnRenamed("median", "_a").checkpoint()
        b = _medians(counts.join(a, _NB), F.col("_l") - overall - F.col("_a"), "room_type").withColumnRenamed("median", "_b").checkpoint()
    seg = counts.groupBy(_NB, "room_type").agg(F.percentile("_l", 0.5, F.col("_n")).alias("_seg"), F.sum("_n").alias("_n"))

    j = rows.join(a, _NB, "left").join(b, "room_type", "left").join(seg, [_NB, "room_type"], "left")
    additive = overall + F.coalesce("_a", F.lit(0.0)) + F.coalesce("_b", F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    w = n / (n + F.lit(prior_weight))
    log_pred = F.when(F.col("_seg").isNull(), additive).otherwise(w * F.col("_seg") + (1 - w) * additive)
    return j.select("listing_id", "held_out", F.exp(log_pred).alias("predicted_price"))


def model_errors(batch: DataFrame, predictions: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Median absolute error on held-out listings: the model against predicting
    the training median of the listing's segment (overall median if unseen)."""
    rows = _rows(batch, holdout_modulus)
    train = rows.where(~F.col("held_out"))
    overall = train.agg(_median(F.col("price"))).scalar()
    seg = train.groupBy(_NB, "room_type").agg(_median(F.col("price")).alias("_seg"))
    held = rows.where(F.col("held_out")).join(seg, [_NB, "room_type"], "left")
    j = held.join(predictions.select("listing_id", "predicted_price"), "listing_id")
    return j.agg(
        F.percentile(F.abs(F.col("predicted_price") - F.col("price")), 0.5).alias("model_mae"),
        F.percentile(F.abs(F.coalesce("_seg", F.lit(overall)) - F.col("price")), 0.5).alias("baseline_mae"),
    )
