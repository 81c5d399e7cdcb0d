"""Parameters of the warehouse: validity bounds, price tiers and report settings."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class WarehouseConfig:
    """Tunable values. They enter plans as literals, so Catalyst folds them."""

    # Inclusive validity bounds used by the quality checks.
    price_min: float = 0
    price_max: float = 100000
    latitude_min: float = -90
    latitude_max: float = 90
    longitude_min: float = -180
    longitude_max: float = 180
    availability_min: int = 0
    availability_max: int = 365

    # Columns a dropped file must carry.
    required_listing_columns: tuple[str, ...] = ("id", "host_id", "neighbourhood", "room_type")
    required_review_columns: tuple[str, ...] = ("listing_id", "date")

    # Upper bound (inclusive) of each nightly price tier; anything above the
    # last named bound is still "luxury".
    tier_bounds: tuple[tuple[str, float], ...] = (
        ("budget", 100),
        ("mid", 200),
        ("premium", 500),
        ("luxury", 999999),
    )

    # Pricing report: the fair band around the segment mean, and the smallest
    # segment worth comparing against.
    price_threshold_pct: float = 0.15
    min_comparables: int = 3

    # Two coordinates closer than this are the same position.
    coordinate_tolerance: float = 1e-9

    # Text that a CSV field may hold to mean "no value".
    missing_tokens: tuple[str, ...] = (
        "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
    )

    # Host performance weights: revenue, reviews, portfolio size.
    host_weights: tuple[float, float, float] = (0.4, 0.4, 0.2)

    # Earth radius in metres for great-circle distances.
    earth_radius_m: float = 6371008.8

    # Streaming lateness allowance in days.
    late_after_days: int = 30

    # Gap (days) that ends an active review period.
    active_gap_days: int = 90

    extra: dict = field(default_factory=dict)


DEFAULT_CONFIG = WarehouseConfig()
