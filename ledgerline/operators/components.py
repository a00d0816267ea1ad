"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import written_once

# Parts that a group is first cut into, so that no task meets a whole large group.
GROUP_PARTS = 128


def links_within_groups(members: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """Links ``a`` > ``b`` that tie together all members with equal ``keys``.

    A group of n members gives about n links, not one per pair.  Each part of a
    group is tied to the part's smallest member, and these to the smallest
    of all, so a group that holds a third of all rows is spread over
    ``GROUP_PARTS`` tasks.
    """
    part = F.pmod(F.xxhash64(member), F.lit(GROUP_PARTS))
    parts = members.select(*keys, F.col(member).alias("a"), part.alias("part"))
    tied = parts.withColumn("b", F.min("a").over(Window.partitionBy(*keys, "part")))
    within = tied.where("a > b").select("a", "b")
    smallest = parts.groupBy(*keys, "part").agg(F.min("a").alias("a"))
    across = smallest.withColumn("b", F.min("a").over(Window.partitionBy(*keys)))
    return within.union(across.where("a > b").select("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``component_id``.

    ``links`` has ids ``a`` > ``b``.  Each pass ties every id's larger
    neighbours to the smallest id next to it, then its smaller ones, until
    only stars around the smallest ids are left.  The number of passes grows
    with the logarithm of the longest chain, and no pass gathers the
    neighbours of an id in one place.  Ids without links, and the smallest
    id of each component, have no row.
    """
    edges = written_once(links)
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = written_once(both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.col("hub")).alias("low")))
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("hub"))
        larger = written_once(larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = written_once(larger.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")))
        smaller = larger.join(lowest, F.col("a") == F.col("hub"))
        smaller = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = written_once(smaller.where("a > b").distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
