"""CSV drops: encodings, quoting and header mapping on hand-built file bodies.

All file contents below are made up for the test.
"""

import datetime as dt

import pytest

from rental_warehouse.sources import csv_drops

D = dt.date(2025, 1, 1)
TS = dt.datetime(2025, 1, 1, 3, 0)


def _files(spark, bodies):
    rows = [(name, kind, D, TS, bytearray(body)) for name, kind, body in bodies]
    return spark.createDataFrame(rows, "file_name string, kind string, load_date date, received_at timestamp_ntz, body binary")


BOM_CRLF = (b"\xef\xbb\xbfID,Name,host_id,neighbourhood,ROOM_TYPE,price,extra\r\n"
            b"1234567890123456789,\"Loft, \"\"big\"\"\nwith view\",7,Centre,Private room,\"$1,200.00\",x\r\n"
            b",NA,8,Centre,Shared room,N/A,y\r\n")
LATIN1 = "id,host_id,neighbourhood,room_type,name\n5,9,Caf\xe9 Quarter,Hotel room,Chez L\xe9a\n".encode("latin-1")
HEADER_ONLY = b"id,host_id,neighbourhood,room_type\n"
MISSING = b"host_id,name\n1,Solo\n"
REVIEWS = b"listing_id,id,date,reviewer_id\r\n5,1,2024-01-02,77\r\n,2,NA,78\r\n"
REVIEWS_NO_DATE = b"LISTING_ID\n5\n"


@pytest.fixture(scope="module")
def files(spark):
    return _files(spark, [
        ("a.csv", "listings", BOM_CRLF), ("b.csv", "listings", LATIN1), ("c.csv", "listings", HEADER_ONLY),
        ("d.csv", "listings", MISSING), ("r.csv", "reviews", REVIEWS), ("s.csv", "reviews", REVIEWS_NO_DATE),
    ])


def test_encoding(files):
    out = {r.file_name: r for r in csv_drops.read_csv_encoding(files).collect()}
    assert (out["a.csv"].had_bom, out["a.csv"].encoding, out["a.csv"].record_count) == (True, "UTF-8", 2)
    assert (out["b.csv"].had_bom, out["b.csv"].encoding, out["b.csv"].record_count) == (False, "ISO-8859-1", 1)
    assert out["c.csv"].record_count == 0


def test_listing_records(files):
    rows = {(r.file_name, r.row_num): r for r in csv_drops.read_listings_csv(files).collect()}
    assert set(rows) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("d.csv", 1)}
    a1 = rows[("a.csv", 1)]
    assert a1.id == "1234567890123456789" and a1.name == 'Loft, "big"\nwith view' and a1.price == "$1,200.00"
    assert a1.room_type == "Private room" and a1.license is None
    a2 = rows[("a.csv", 2)]
    assert a2.id is None and a2.name is None and a2.price is None
    b1 = rows[("b.csv", 1)]
    assert b1.neighbourhood == "Café Quarter" and b1.name == "Chez Léa"
    d1 = rows[("d.csv", 1)]
    assert d1.id is None and d1.host_id == "1" and d1.room_type is None


def test_conform(files):
    out = {(r.file_name, r.row_num): r for r in csv_drops.conform_listings(csv_drops.read_listings_csv(files)).collect()}
    assert out[("a.csv", 1)].id == 1234567890123456789
    assert out[("a.csv", 2)].id is None and out[("a.csv", 2)].host_id == 8


def test_schema_checks(files):
    ls = {r.file_name: r for r in csv_drops.header_check(files, "listings", ("id", "host_id", "neighbourhood", "room_type")).collect()}
    assert ls["a.csv"]["pass"] and ls["c.csv"]["pass"]
    assert ls["d.csv"].missing == ["id", "neighbourhood", "room_type"] and not ls["d.csv"]["pass"]
    rs = {r.file_name: r for r in csv_drops.header_check(files, "reviews", ("listing_id", "date")).collect()}
    assert rs["r.csv"]["pass"] and rs["s.csv"].missing == ["date"]


def test_review_records(files):
    rows = sorted(csv_drops.read_reviews_csv(files).collect(), key=lambda r: (r.file_name, r.row_num))
    assert [(r.file_name, r.row_num, r.listing_id, r.date) for r in rows] == [
        ("r.csv", 1, "5", "2024-01-02"), ("r.csv", 2, None, None), ("s.csv", 1, "5", None)]


def test_split_records_keeps_quoted_line_breaks():
    assert list(csv_drops.split_records('a,b\r\n"x\r\ny",2\r\n\r\n')) == [["a", "b"], ["x\r\ny", "2"]]


def test_drops_load_into_the_warehouse(spark):
    from pyspark.sql import functions as F

    from rental_warehouse.plans.loads import staging_from_drops
    from rental_warehouse.plans.warehouse import Warehouse
    from rental_warehouse.session import run_dir

    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    first = b"id,host_id,neighbourhood,room_type,name,price\n1,7,Centre,Private room,Loft,$100.00\n1,7,Centre,Private room,Loft B,$120.00\n"
    second = b"ROOM_TYPE,ID,host_id,neighbourhood,name\nShared room,2,8,Old Town,Attic\n"
    revs = b"listing_id,date\n1,2024-12-30\n1,2024-12-30\n2,2024-12-31\n9,2024-12-31\n"
    rows = [("a.csv", "listings", d1, TS, bytearray(first)), ("b.csv", "listings", d1, dt.datetime(2025, 1, 1, 4), bytearray(second)),
            ("r.csv", "reviews", d2, TS, bytearray(revs))]
    files = spark.createDataFrame(rows, "file_name string, kind string, load_date date, received_at timestamp_ntz, body binary")
    listings, reviews = staging_from_drops(files)
    nums = sorted((r.id, r.row_num) for r in listings.collect())
    assert nums == [(1, 1), (1, 2), (2, 3)]  # numbered across the load's files in arrival order
    wh = Warehouse(spark, run_dir(spark, "test-drops"))
    for day in (d1, d2):
        wh.load(listings.where(F.col("load_date") == day), reviews.where(F.col("load_date") == day), day)
    snaps = {r.listing_id: r for r in wh.snapshots().collect()}
    assert set(snaps) == {1, 2} and str(snaps[1].price) == "120.00"  # the later row of listing 1 wins
    assert sorted((r.listing_id, str(r.review_date)) for r in wh.review_facts().collect()) == [
        (1, "2024-12-30"), (1, "2024-12-30"), (2, "2024-12-31")]


def test_long_fields_and_lone_carriage_returns_stay_whole():
    long = "x" * 1_000_000
    text = f'id,name\r\n1,"{long}"\n2,a\rb\n3,"c\r"\n'
    assert list(csv_drops.split_records(text)) == [["id", "name"], ["1", long], ["2", "a\rb"], ["3", "c\r"]]


def test_header_check_reads_the_first_line_only(spark):
    files = spark.createDataFrame(
        [("f", dt.date(2025, 6, 2), "listings", bytearray(b'\nID,"host_id"\r\n1,"never closed\n'))],
        "file_name string, load_date date, kind string, body binary")
    assert csv_drops.header_check(files, "listings", ("id", "host_id", "price")).first().missing == ["price"]
    assert csv_drops.missing_columns(files, {"listings": ("id", "price")}) == {(dt.date(2025, 6, 2), "listings"): ["price"]}
