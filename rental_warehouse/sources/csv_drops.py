"""Raw CSV drops: decode each file, split it into records, map headers by name.

A drop is one row of ``feed_files`` holding a whole file body. Encoding is
decided on the JVM side: a UTF-8 byte-order mark is dropped, bodies that are
valid UTF-8 decode as UTF-8 and anything else as ISO-8859-1 (one character per
byte, so decoding never fails). Splitting a body into records needs a quote
aware scan (quoted fields may hold commas, doubled quotes and line breaks), so
each file is split by the standard ``csv`` module inside ``mapInPandas``; the
files are spread over tasks and each is small. Header matching, missing-value
tokens and casting are Spark expressions again.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import chain, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig
from rental_warehouse.functions.parse import lenient_double, lenient_integer, parse_iso_date

LISTING_FIELDS = (
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude", "longitude",
    "room_type", "price", "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
    "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm", "license",
)
REVIEW_FIELDS = ("listing_id", "date")

_BOM = bytes.fromhex("efbbbf")

RECORD_SCHEMA = (
    "file_name string, load_date date, kind string, row_num bigint, header array<string>, fields array<string>"
)


def decode_bodies(files: DataFrame) -> DataFrame:
    """Adds ``had_bom``, ``encoding`` and the decoded ``text`` of each file body."""
    had_bom = F.substring("body", 1, 3) == F.lit(_BOM)
    rest = F.when(had_bom, F.expr("substring(body, 4)")).otherwise(F.col("body"))
    valid_utf8 = F.expr("is_valid_utf8(cast(_rest as string))")
    out = files.withColumns({"had_bom": had_bom, "_rest": rest})
    out = out.withColumn("encoding", F.when(valid_utf8, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")))
    text = F.when(F.col("encoding") == "UTF-8", F.decode("_rest", "UTF-8")).otherwise(F.decode("_rest", "ISO-8859-1"))
    return out.withColumn("text", text).drop("_rest")


#: Records handed on at once, so that a large file does not stand in memory a second time.
RECORDS_AT_ONCE = 5000

csv.field_size_limit(sys.maxsize)  # a field may be as long as its file


def split_records(text: str) -> Iterator[list[str]]:
    """CSV records of a decoded body; LF or CRLF line ends, quoted fields kept whole.

    Blank lines carry no record. A carriage return on its own is part of its
    field; the parser would end the record there, so another character that the
    text does not use stands in for it meanwhile.
    """
    if not re.search(r"\r(?!\n)", text):
        yield from filter(None, csv.reader(io.StringIO(text, newline="\n")))
        return
    spare = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    for record in csv.reader(io.StringIO(re.sub(r"\r(?!\n)", spare, text), newline="\n")):
        if record:
            yield [field.replace(spare, "\r") for field in record]


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["file_name", "load_date", "kind", "row_num", "header", "fields"]
    for pdf in batches:
        for fname, ldate, kind, text in zip(pdf["file_name"], pdf["load_date"], pdf["kind"], pdf["text"]):
            records = split_records(text or "")
            header = next(records, [])
            rows = chain([(fname, ldate, kind, 0, header, header)],
                         ((fname, ldate, kind, i, header, rec) for i, rec in enumerate(records, 1)))
            while part := list(islice(rows, RECORDS_AT_ONCE)):
                yield pd.DataFrame(part, columns=names)


def file_records(files: DataFrame, header_only: bool = False) -> DataFrame:
    """One row per record of every file: row 0 is the header (also for an empty
    file), data records are numbered from 1 in file order. ``header_only`` looks
    at the first line alone."""
    decoded = decode_bodies(files).select("file_name", "load_date", "kind", "text")
    if header_only:
        decoded = decoded.withColumn("text", F.regexp_extract("text", r"^[\r\n]*([^\n]*?)\r?(?:\n|\z)", 1))
    return decoded.mapInPandas(_records, RECORD_SCHEMA)


def _field(name: str, config: WarehouseConfig) -> Column:
    """The value under header ``name`` (case and surrounding spaces ignored), or NULL."""
    norm = F.transform("header", lambda h: F.lower(F.trim(h)))
    pos = F.array_position(norm, F.lit(name))
    raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
    return F.when(raw.isin(*config.missing_tokens) | (raw == F.lit("")), F.lit(None).cast("string")).otherwise(raw)


def _read_kind(files: DataFrame, kind: str, fields: tuple[str, ...], config: WarehouseConfig) -> DataFrame:
    recs = file_records(files.where(F.col("kind") == kind))
    data = recs.where(F.col("row_num") > 0)
    return data.select("file_name", "load_date", "row_num", *[_field(n, config).alias(n) for n in fields])


def read_listings_csv(files: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every data record of the listings drops as text under the expected names."""
    return _read_kind(files, "listings", LISTING_FIELDS, config)


def read_reviews_csv(files: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every data record of the reviews drops: ``listing_id`` and ``date`` as text."""
    return _read_kind(files, "reviews", REVIEW_FIELDS, config)


def read_csv_encoding(files: DataFrame) -> DataFrame:
    """Per file: byte-order mark, chosen encoding and number of data records."""
    enc = decode_bodies(files).select("file_name", "had_bom", "encoding")
    counts = file_records(files).groupBy("file_name").agg(F.count_if(F.col("row_num") > 0).alias("record_count"))
    return enc.join(counts, "file_name", "left").select(
        "file_name", "had_bom", "encoding", F.coalesce("record_count", F.lit(0)).alias("record_count"))


def header_check(files: DataFrame, kind: str, required: tuple[str, ...]) -> DataFrame:
    """Per file of ``kind``: the required columns its header lacks, before any padding."""
    heads = file_records(files.where(F.col("kind") == kind), header_only=True).where(F.col("row_num") == 0)
    norm = F.transform("header", lambda h: F.lower(F.trim(h)))
    req = F.array(*[F.lit(r) for r in required])
    missing = F.filter(req, lambda r: ~F.array_contains(norm, r))
    return heads.select("file_name", req.alias("required"), missing.alias("missing")).withColumn(
        "pass", F.size("missing") == 0)


def missing_columns(files: DataFrame, required: dict[str, tuple[str, ...]]) -> dict[tuple, list[str]]:
    """For each (load date, kind), the required columns that some of its files lack.

    The result has at most one entry for each load and kind.
    """
    parts = [header_check(files, kind, names).join(files.select("file_name", "load_date"), "file_name")
             .groupBy("load_date").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("missing")))).alias("missing"))
             .withColumn("kind", F.lit(kind)) for kind, names in required.items()]
    return {(r["load_date"], r["kind"]): r["missing"] for part in parts for r in part.collect()}


def conform_listings(records: DataFrame) -> DataFrame:
    """Parsed listing records cast to the staging types, leniently.

    Numbers and dates are read after stripping white space; bad values become
    NULL rather than failing the load. Text columns stay as delivered.
    """
    ints = ("minimum_nights", "number_of_reviews", "calculated_host_listings_count", "availability_365",
            "number_of_reviews_ltm")
    return records.select(
        "file_name", "row_num",
        lenient_integer("id", "bigint").alias("id"),
        "name",
        lenient_integer("host_id", "bigint").alias("host_id"),
        "host_name", "neighbourhood_group", "neighbourhood",
        lenient_double("latitude").alias("latitude"),
        lenient_double("longitude").alias("longitude"),
        "room_type", "price",
        *[lenient_integer(c, "int").alias(c) for c in ints[:2]],
        parse_iso_date("last_review").alias("last_review"),
        lenient_double("reviews_per_month").alias("reviews_per_month"),
        *[lenient_integer(c, "int").alias(c) for c in ints[2:]],
        "license",
    )
