"""Cleaning rules on hand-built rows, including odd values."""

import datetime as dt
from decimal import Decimal


from rental_warehouse.functions.parse import lenient_double, lenient_integer, parse_iso_date, parse_price
from rental_warehouse.functions.text import clean_text
from rental_warehouse.operators import cleaning

from .fixtures import listings_df


def test_two_listing_rows(spark):
    rows = [
        dict(id=1, host_id=100, host_name="Host", neighbourhood="Downtown", neighbourhood_group="Ward A",
             room_type="Entire home/apt", price="$150.00", latitude=40.7, longitude=-74.0, minimum_nights=2,
             number_of_reviews=10, number_of_reviews_ltm=2, reviews_per_month=0.5,
             calculated_host_listings_count=1, availability_365=200),
        dict(row_num=2, id=2, host_id=1, neighbourhood="X", neighbourhood_group="Y", room_type="Private room",
             price="150", latitude=40.0, longitude=-74.0, availability_365=365),
    ]
    out = {r.id: r for r in cleaning.clean_listings(listings_df(spark, rows)).collect()}
    assert out[1].price_clean == Decimal("150.00") and out[1].price_tier == "mid"
    assert out[1].estimated_revenue_365 == Decimal("82.19") and out[1].occupancy_rate == Decimal("0.4521")
    assert out[2].price_clean == Decimal("150.00") and out[2].price_tier == "mid"
    assert out[2].estimated_revenue_365 == Decimal("150.00") and out[2].occupancy_rate == Decimal("0.0000")


def test_price_revenue_occupancy_tier(spark):
    cases = [
        ("$1,200.00", 0, "1200.00", "0.00", "1.0000", "luxury"),
        ("100", 400, "100.00", "109.59", "0.0000", "budget"),
        ("100", -10, "100.00", "-2.74", "1.0000", "budget"),
        ("100.01", None, "100.01", "0.00", "1.0000", "mid"),
        ("500", 365, "500.00", "500.00", "0.0000", "premium"),
        ("$0.00", 73, "0.00", "0.00", "0.8000", "budget"),
        ("-5", 365, "-5.00", "-5.00", "0.0000", "unknown"),
        ("ask", 73, None, None, "0.8000", "unknown"),
        ("$2,000,000", 365, "2000000.00", "2000000.00", "0.0000", "luxury"),
        ("  $87.50\t", 365, "87.50", "87.50", "0.0000", "budget"),
        ("150 EUR", 365, None, None, "0.0000", "unknown"),
        ("", 365, None, None, "0.0000", "unknown"),
        (None, None, None, None, "1.0000", "unknown"),
    ]
    rows = [dict(row_num=i, id=i, price=p, availability_365=a) for i, (p, a, *_) in enumerate(cases)]
    out = {r.row_num: r for r in cleaning.clean_listings(listings_df(spark, rows)).collect()}
    for i, (_, _, price, rev, occ, tier) in enumerate(cases):
        r = out[i]
        assert r.price_clean == (Decimal(price) if price else None), (i, r.price_clean)
        assert r.estimated_revenue_365 == (Decimal(rev) if rev else None), (i, r.estimated_revenue_365)
        assert r.occupancy_rate == Decimal(occ), (i, r.occupancy_rate)
        assert r.price_tier == tier, (i, r.price_tier)


def test_text_and_dates(spark):
    df = spark.createDataFrame(
        [(" \tLoft ", "nan", "2024-02-03 "), ("Nan", " nan ", "2024-02-30"), ("", None, "2024-2-3"),
         ("x", "y", "2023-07-04T10:00:00"), ("x", "y", "15/03/2024"), ("x", "y", None)],
        "a string, b string, d string")
    out = df.select(clean_text("a").alias("a"), clean_text("b").alias("b"), parse_iso_date("d").alias("d")).collect()
    assert [r.a for r in out] == ["Loft", "Nan", "", "x", "x", "x"]
    assert [r.b for r in out] == [None, None, None, "y", "y", "y"]
    assert [r.d for r in out] == [dt.date(2024, 2, 3), None, None, None, None, None]


def test_lenient_numbers(spark):
    vals = ["12", " +5 ", "-2.7", "2.7", "1e3", "abc", "9223372036854775808", "1234567890123456789", "", None, ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = df.select(lenient_integer("v", "bigint").alias("i"), lenient_integer("v", "int").alias("n"),
                    lenient_double("v").alias("d")).collect()
    assert [r.i for r in out] == [12, 5, -2, 2, None, None, None, 1234567890123456789, None, None, 0]
    assert out[7].n is None  # out of the int range
    assert [r.d for r in out][:6] == [12.0, 5.0, -2.7, 2.7, 1000.0, None]
    nan = spark.createDataFrame([("NaN",), ("inf",), ("150d",)], "v string").select(lenient_double("v").alias("d"))
    assert [r.d for r in nan.collect()] == [None, None, None]


def test_parse_price_rejects_non_numbers(spark):
    df = spark.createDataFrame([("$1,234.50",), ("1.5e2",), ("N/A",), ("$99,999,999,999.00",)], "p string")
    got = [r.p for r in df.select(parse_price("p").alias("p")).collect()]
    assert got == [Decimal("1234.50"), Decimal("150.00"), None, None]


def test_loadable_last_row_wins(spark):
    rows = [
        dict(row_num=1, id=1, name="first", room_type=""),
        dict(row_num=5, id=1, name="last", room_type=" "),
        dict(row_num=2, id=None, name="no id"),
        dict(row_num=3, id=3, host_id=None),
        dict(row_num=4, id=4, name="", license="", room_type=None, neighbourhood=""),
    ]
    batch = cleaning.loadable_listings(cleaning.clean_listings(listings_df(spark, rows)))
    out = {r.id: r for r in batch.collect()}
    assert set(out) == {1, 4}
    assert out[1].name == "last" and out[1].row_num == 5 and out[1].room_type == "Unknown"
    assert out[4].name is None and out[4].license is None and out[4].room_type == "Unknown"
    assert out[4].neighbourhood is None


def test_latest_load_filter_reaches_the_scan(spark, sf001):
    from rental_warehouse.plans import reports

    plan = reports.pricing_intelligence(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ScalarSubquery" in plan or "Subquery" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_iso_dates_name_real_days(spark):
    vals = ["2024-02-30", "2023-02-29", "2024-02-29", " 2024-12-31\t", "0000-01-01", "2024-13-01", "1999-04-31",
            "0001-01-01", "+2024-01-01", "2024-01-01 "]
    got = [r.d for r in spark.createDataFrame([(v,) for v in vals], "s string").select(parse_iso_date("s").alias("d")).collect()]
    assert got == [None, None, dt.date(2024, 2, 29), dt.date(2024, 12, 31), None, None, None, dt.date(1, 1, 1), None,
                   dt.date(2024, 1, 1)]
