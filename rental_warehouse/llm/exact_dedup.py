"""Exact deduplication by progressive refinement.

Texts can only be equal if their lengths are, then if the hashes of their first
characters are, then if the hashes of the whole texts are. Each step groups only
what the step before left in groups of two or more, on narrow rows: the texts
themselves are never shuffled. Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_warehouse.llm.common import small_side, written

#: Characters that the second step hashes.
PREFIX_CHARS = 200


def plain_text(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """Groups of documents whose texts are equal but for runs of white space.

    One row for each row of ``docs``, with columns

    * ``doc_id``;
    * ``keep_id``: the smallest ``doc_id`` of the group, null only if all are;
    * ``group_size``: the number of rows with this text;
    * ``kept``: true for exactly one row of the group, one with ``keep_id``;
    * ``text_sha256``: of the text as compared. It is null where the length or
      the first characters already tell a text from all others, unless
      ``hash_all`` asks for it everywhere.

    Null texts count as empty, so they are copies of each other. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    text = plain_text()
    length = F.length(text)
    start = F.xxhash64(length, F.substring(text, 1, PREFIX_CHARS))

    shapes = written(docs.groupBy(length.alias("length"), start.alias("start")).agg(F.count(F.lit(1)).alias("n")), "text-shapes")
    shared_length = shapes.groupBy("length").agg(F.sum("n").alias("n")).where("n > 1").select("length")
    shared_start = written(shapes.where("n > 1").join(shared_length, "length", "left_semi").select("start"), "text-starts")

    # The narrow keys of the groups that are left decide whose whole text is hashed.
    survivors = small_side(shared_start).withColumnRenamed("start", "shared")
    marked = docs.select("doc_id", text.alias("text"), start.alias("start")).join(
        survivors, F.col("start") == F.col("shared"), "left")
    whole = F.sha2("text", 256)
    hashed = written(marked.select(
        "doc_id", F.col("shared").isNotNull().alias("open"),
        (whole if hash_all else F.when(F.col("shared").isNotNull(), whole)).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "text-hashes")

    open_, alone = hashed.where("open"), hashed.where("NOT open")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    # Written first: a join in the same stage as its aggregate is not split where one text is very common.
    groups = written(open_.groupBy("text_sha256").agg(first, F.count(F.lit(1)).alias("group_size")), "text-groups")
    grouped = open_.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return grouped.unionByName(alone.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The rows to drop are few beside those that stay, so they are what is looked
    up. Rows that share both id and text cannot be told apart by a look-up; one
    of each such set is taken.
    """
    found = exact_duplicates(docs).where("group_size > 1")
    per_id = written(found.groupBy("doc_id", "text_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.max("kept").alias("stays")), "text-copies")
    gone = per_id.where("copies > 1 OR NOT stays").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    again = per_id.where("copies > 1 AND stays").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    match = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.sha2(plain_text(), 256) == F.col("_sha"))
    once = docs.join(small_side(again), match).dropDuplicates(["_id", "_sha"]).select(*[docs[c] for c in docs.columns])
    return docs.join(small_side(gone), match, "left_anti").union(once)
