"""A hash tree over the documents: one root for a data set, and a proof for each document.

Whoever holds the root can tell whether a document is the one that went into it, given
only the hashes that stand beside its path to the root. Each language has a tree of its
own, so that one language can be published alone; their roots are the leaves of the
tree above them. Nodes are combined eight at a time.

A parent keeps a copy of its hash state before each child. To replace a child, hashing
goes on from the copy with the new child and those to its right; what stands to its left
is not hashed again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.llm.common import small_side, written

FANOUT = 8
#: Levels that one task builds at a time, over at most FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(values: dict[str, Column]) -> Column:
    """The hash of a document: each value with its length in bytes before it, ``-`` where it is null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(values[c]) for c in LEAF_COLUMNS]), 256)


def _grow(nodes: list[bytes], tree_size: int) -> tuple[list[tuple[list[bytes], list]], bytes]:
    """The levels over a block of nodes, each as its nodes and the hash state before each of them, and the top.

    A block that is the whole tree ends in its root; any other always has all levels.
    """
    levels = []
    while len(nodes) > 1 or (tree_size > BLOCK and len(levels) < BLOCK_LEVELS):
        states, parents = [], []
        for first in range(0, len(nodes), FANOUT):
            state = sha256()
            for node in nodes[first:first + FANOUT]:
                states.append(state.copy())
                state.update(node)
            parents.append(state.hexdigest().encode())
        levels.append((nodes, states))
        nodes = parents
    return levels, nodes[0]


def _siblings(levels, place: int):
    """Level by level: the state before the node's place, and the nodes to its left and right."""
    for nodes, states in levels:
        first = place - place % FANOUT
        yield states[place], b"".join(nodes[first:place]), b"".join(nodes[place + 1:first + FANOUT])
        place //= FANOUT


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """The nodes with their ``place`` in their tree, from 0, and the ``tree_size``.

    Rows are dealt by ranges and sorted within them, so that a tree may be spread over
    any number of tasks. Where each range starts follows from a table with one row for
    each range and tree.
    """
    row = F.monotonically_increasing_id()
    ordered = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", row), "manifest-nodes")
    part = F.shiftright("row", 33)
    earlier = Window.partitionBy("tree").orderBy("part")
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = written(runs.select(
        "tree", "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("tree_size")), "manifest-starts")
    return ordered.withColumn("part", part).join(small_side(starts), ["tree", "part"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _block_tops(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    tree, place, size = rows[["tree", "place", "tree_size"]].iloc[0]
    _, top = _grow([h.encode() for h in rows["hash"]], size)
    return pd.DataFrame({"tree": [tree], "place": [place // BLOCK], "tree_size": [-(-size // BLOCK)], "hash": [top.decode()]})


_NODE = "tree string, place bigint, tree_size bigint, hash string"
_PATH = "tree string, place bigint, left array<string>, right array<string>, tree_root string"


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK)


def _build(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, then the tops of their blocks, the tops of blocks of those, up to the roots."""
    stages = [nodes]
    size = nodes.agg(F.max("tree_size")).collect()[0][0] or 0
    while size > 1 or len(stages) == 1:
        stages.append(written(stages[-1].select("tree", "place", "tree_size", "hash").groupBy("tree", _block()).applyInPandas(
            _block_tops, _NODE), "manifest-tops"))
        size = -(-size // BLOCK)
    return stages


def _paths(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The path of each node to the root: that within its block, then that of the block's top."""
    nodes, above = nodes.sort_values("place"), above.iloc[0]
    levels, _ = _grow([h.encode() for h in nodes["hash"]], nodes["tree_size"].iloc[0])
    left, right = [], []
    for place in range(len(nodes)):
        path = list(_siblings(levels, place))
        left.append([p[1].decode() for p in path] + list(above["left"]))
        right.append([p[2].decode() for p in path] + list(above["right"]))
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "left": left, "right": right, "tree_root": above["tree_root"]})


def _descend(stages: list[DataFrame], top: DataFrame) -> DataFrame:
    """The paths of the tops of the lowest blocks, from the path of each tree's root."""
    for nodes in reversed(stages[1:-1]):
        top = nodes.groupBy("tree", _block()).cogroup(top.groupBy("tree", "place")).applyInPandas(_paths, _PATH)
    return top


def _folded(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proof and recomputed root of each leaf of a block."""
    leaves, above = leaves.sort_values("place"), above.iloc[0]
    levels, _ = _grow([h.encode() for h in leaves["hash"]], leaves["tree_size"].iloc[0])
    higher = [(sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(above["left"], above["right"])]
    proofs, roots = [], []
    for place, node in enumerate(leaves["received"]):
        proof, node = sha256(), node.encode()
        for state, left, right in [*_siblings(levels, place), *higher]:
            proof.update(left + right)
            state = state.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
        proofs.append(proof.hexdigest())
        roots.append(node.decode())
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["hash"], "subroot": above["tree_root"],
                         "proof_sha256": proofs, "folded_root": roots})


def verify_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Builds the hash tree over ``docs`` and holds a received copy of each document against its root.

    ``received`` gives, for some of the columns ``doc_id``, ``source``, ``lang``,
    ``n_chars`` and ``text``, what the copy holds instead; without it the documents
    themselves are verified. One row for each row of ``docs``:

    * ``doc_id``, ``leaf`` (the document's hash), ``subroot`` (of its language) and ``root``;
    * ``proof_sha256``: of the hashes beside the path to the root, from the leaf up;
    * ``folded_root``: the root that follows from the copy and those hashes;
    * ``verified``: whether that is the root.

    In each language, documents stand by ``doc_id``, null first; rows with the same id
    by their hash, so repeated rows all count and their order makes no difference.
    Documents without a language have a tree of their own. Columns may be null, texts
    empty; other columns are ignored. No documents give no rows.
    """
    own = {c: F.col(c) for c in LEAF_COLUMNS}
    # A name that is never null and keeps the order of the languages, null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("-"))
    # Written first, since dealing rows by ranges reads them twice and the texts should be read once.
    hashes = written(docs.select("doc_id", tree.alias("tree"), leaf_hash(own).alias("hash"),
                                 leaf_hash(own | (received or {})).alias("received")), "manifest-hashes")
    leaves = _numbered(hashes, "doc_id", "hash")

    by_language = _build(leaves)
    subroots = by_language[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "hash")
    whole = _build(_numbered(subroots, "language"))
    root = whole[-1].select("hash")

    no_path = F.array().cast("array<string>")
    top = whole[-1].select("tree", "place", no_path.alias("left"), no_path.alias("right"), F.col("hash").alias("tree_root"))
    blocks_above = _descend(whole, top)
    languages = whole[0].groupBy("tree", _block()).cogroup(blocks_above.groupBy("tree", "place")).applyInPandas(_paths, _PATH)
    named = whole[0].select(F.col("language"), "place", F.col("hash").alias("subroot")).join(languages.drop("tree", "tree_root"), "place").select(
        F.col("language").alias("tree"), F.lit(0).cast("bigint").alias("place"), "left", "right", F.col("subroot").alias("tree_root"))

    above = written(_descend(by_language, named), "manifest-paths")
    # Ids travel as text: pandas would round large ones where some are null.
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))
    checked = leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInPandas(
        _folded, "doc_id string, leaf string, subroot string, proof_sha256 string, folded_root string")
    return checked.withColumn("root", root.scalar()).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
