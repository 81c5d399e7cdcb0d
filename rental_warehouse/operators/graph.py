"""Connected components on Spark, and host groups that share licence numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_warehouse.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``root``.

    ``links`` has two columns of one orderable type; a link with a null or with
    two equal ends adds nothing. ``root`` is the smallest node that can be
    reached, and roots themselves are listed too.

    Large-star and small-star steps take turns: the first hangs the larger
    neighbours of a node on its smallest one, the second the smaller ones. A
    chain of n nodes needs about log n turns, and no turn makes more links than
    the one before. Both steps are partially aggregated minimums and joins that
    adaptive execution can split, so a node with very many links is not a
    bottleneck. Each turn is checkpointed to the shared folder. It ends when a
    turn changes nothing; there is no limit on the number of turns.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    state = _state(stars)
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").where(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = small.union(low).distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            return stars.union(stars.select("root", "root").distinct())


def _state(stars: DataFrame) -> tuple:
    """The number of links and a sum over them, which tells whether a turn changed any."""
    total = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), total).first())


def licence_links(batch: DataFrame) -> DataFrame:
    """(host, licence) pairs; licence text compared ignoring case and surrounding
    spaces, and licences without a digit (such as ``exempt``) ignored."""
    lic = F.lower(F.trim(F.col("license")))
    return batch.where(F.col("license").rlike("[0-9]")).select("host_id", lic.alias("licence")).distinct()


def connected_hosts(links: DataFrame) -> DataFrame:
    """Component label (smallest host id) of every host in the host-licence graph.

    Hosts of one licence are each linked to its smallest host: as many links as
    there are (host, licence) pairs, never all pairs of hosts.
    """
    first = links.groupBy("licence").agg(F.min("host_id").alias("first_host"))
    pairs = links.join(first, "licence").select("host_id", "first_host")
    roots = connected_components(pairs).withColumnsRenamed({"node": "host_id", "root": "label"})
    return links.select("host_id").distinct().join(roots, "host_id", "left").select(
        "host_id", F.coalesce("label", "host_id").alias("label"))


def operator_groups(batch: DataFrame) -> DataFrame:
    """Hosts linked by shared licences, directly or through other hosts.

    One row per host in a group of two or more: the group id (smallest host id),
    the number of hosts and the number of the batch's listings they hold.
    """
    labels = connected_hosts(licence_links(batch))
    per_host = batch.groupBy("host_id").agg(F.count(F.lit(1)).alias("_listings"))
    members = labels.join(per_host, "host_id", "left")
    groups = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("group_hosts"), F.sum(F.coalesce("_listings", F.lit(0))).alias("group_listings"))
    return members.join(groups.where(F.col("group_hosts") >= 2), "label").select(
        "host_id", F.col("label").alias("group_id"), "group_hosts", F.col("group_listings").cast("bigint").alias("group_listings"))
