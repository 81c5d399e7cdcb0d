"""Nightly price tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig


def price_tier(price: Column | str, config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    """NULL or negative: ``unknown``; else the first tier whose bound is not
    exceeded; above every bound still the last (``luxury``)."""
    p = F.col(price) if isinstance(price, str) else price
    names = [n for n, _ in config.tier_bounds]
    expr = F.when(p.isNull() | (p < 0), F.lit("unknown"))
    for name, bound in config.tier_bounds[:-1]:
        expr = expr.when(p <= F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))
