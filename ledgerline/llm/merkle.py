"""A manifest that proves which rows a table held: a Merkle tree per language, and one over the languages.

Leaves are hashed where the rows lie, and only hashes are sorted and moved.
Each tree is cut into slices of a few thousand neighbouring leaves. A slice works out
which nodes outside it the proofs of its leaves need: the union of all
missing coordinates, which is small because neighbours share their way to the
root. It fetches these once, derives the nodes inside it from its own leaves,
and writes out each leaf's proof from both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored

#: Neighbouring nodes that are hashed into their parent.
RUN = 8
#: Levels of a tree inside a slice, which so has ``RUN**SLICE_LEVELS`` leaves.
SLICE_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 over values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _hash(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _parents(nodes: Sequence[str]) -> list[str]:
    return [_hash(nodes[at : at + RUN]) for at in range(0, len(nodes), RUN)]


def _placed(leaves: DataFrame) -> DataFrame:
    """Each leaf's ``tree`` (its language's rank), ``at`` (its place there) and the tree's ``size``.

    Leaves are dealt out by range; each range counts its own, and the counts
    of the ranges before it give the places.
    """
    order = ["lang", "doc_id", "leaf", "received"]
    ranged = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    counts = ranged.groupBy("lang", "part").agg(F.count("*").alias("n"))
    of_lang = Window.partitionBy("lang")
    before = F.coalesce(F.sum("n").over(of_lang.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tree = (F.dense_rank().over(Window.orderBy("lang")) - 1).cast("long")
    parts = counts.select(F.col("lang").alias("of"), F.col("part").alias("in"), before.alias("before"), F.sum("n").over(of_lang).alias("size"), tree.alias("tree"))
    here = Window.partitionBy("lang", "part").orderBy("doc_id", "leaf", "received")
    numbered = ranged.withColumn("nth", F.row_number().over(here) - 1)
    # One row per range and language, so this side stays small at any size.
    found = numbered.join(F.broadcast(parts), (F.col("part") == F.col("in")) & F.col("lang").eqNullSafe(F.col("of")))
    return found.select("tree", (F.col("before") + F.col("nth")).alias("at"), "size", "doc_id", "leaf", "received")


def _inside(leaves: list[str], size: int, slice_levels: int) -> list[list[str]]:
    """The levels of a slice, from its leaves to its one top node; a tree that fits into a slice ends at its root."""
    levels = [leaves]
    while len(levels) <= slice_levels and (size > RUN**slice_levels or len(levels[-1]) > 1):
        levels.append(_parents(levels[-1]))
    return levels


def _tops_of_slices(placed: DataFrame, slice_levels: int) -> DataFrame:
    """The top node of each slice, with its place among them and their number."""
    width = RUN**slice_levels

    def top(leaves: pd.DataFrame) -> pd.DataFrame:
        tree, at, size = (int(leaves[c].iloc[0]) for c in ("tree", "at", "size"))
        nodes = _inside(leaves.sort_values("at")["leaf"].tolist(), size, slice_levels)[-1]
        return pd.DataFrame({"tree": tree, "at": at // width, "size": -(-size // width), "hash": nodes})

    rows = placed.select("tree", "at", "size", "leaf", F.expr(f"at div {width}").alias("slice"))
    return rows.groupBy("tree", "slice").applyInPandas(top, "tree long, at long, size long, hash string")


def _grown(lowest: DataFrame) -> tuple[DataFrame, int]:
    """All levels from ``lowest`` up to the trees' roots, and how many there are. Each has an eighth of the nodes below it."""
    levels = [stored(lowest)]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        run = F.transform(F.sort_array(F.collect_list(F.struct("at", "hash"))), lambda node: node["hash"])
        parents = levels[-1].where("size > 1").groupBy("tree", F.expr(f"at div {RUN}").alias("up"), "size").agg(F.sha2(F.array_join(run, ""), 256).alias("hash"))
        levels.append(stored(parents.select("tree", F.col("up").alias("at"), F.ceil(F.col("size") / RUN).alias("size"), "hash")))
    nodes = levels[0].withColumn("level", F.lit(0))
    for n, level in enumerate(levels[1:], 1):
        nodes = nodes.union(level.withColumn("level", F.lit(n)))
    return nodes, len(levels)


def _missing(paths: DataFrame, levels: int) -> DataFrame:
    """Coordinates of the nodes beside the way from ``at`` to the root of a tree with ``size`` nodes at level 0."""
    wanted = []
    for level in range(levels - 1):
        own, last = F.expr(f"at div {RUN**level}"), F.ceil(F.col("size") / RUN**level) - 1
        begin = F.expr(f"at div {RUN ** (level + 1)}") * RUN
        beside = F.filter(F.sequence(begin, F.least(begin + RUN - 1, last)), lambda x: x != own)
        inner = F.when(last > 0, beside)  # the root has no neighbours
        wanted.append(paths.select("slice_tree", "slice", "tree", F.lit(level).alias("level"), own.alias("own"), F.explode(inner).alias("at")))
    found = wanted[0] if wanted else paths.select("slice_tree", "slice", "tree", F.lit(0).alias("level"), F.col("at").alias("own"), "at").limit(0)
    for more in wanted[1:]:
        found = found.union(more)
    return found


def _folded(node: str, run: Sequence[str], place: int) -> str:
    """The parent of a node, from the others of its run and its place among them."""
    return _hash([*run[:place], node, *run[place:]])


def _way_up(fetched: pd.DataFrame, width: int) -> list[tuple[list[str], int]]:
    """For each level above a node of a tree with ``width`` nodes: the others of its run, and its place among them."""
    steps: list[tuple[list[str], int]] = []
    while width > 1:
        run = fetched[fetched["level"] == len(steps)].sort_values("at")
        steps.append((run["hash"].tolist(), int((run["at"] < run["own"]).sum())))
        width = -(-width // RUN)
    return steps


def _proofs(leaves: pd.DataFrame, fetched: pd.DataFrame, slice_levels: int) -> pd.DataFrame:
    """Subroot, root and proof of each leaf of a slice, and the root that the received row leads to."""
    leaves = leaves.sort_values("at")
    size, trees = int(leaves["size"].iloc[0]), int(leaves["trees"].iloc[0])
    inside = _inside(leaves["leaf"].tolist(), size, slice_levels)
    to_subroot = _way_up(fetched[~fetched["upper"]], -(-size // RUN**slice_levels))
    to_root = to_subroot + _way_up(fetched[fetched["upper"]], trees)

    def climb(node: str, steps: list[tuple[list[str], int]]) -> str:
        for run, place in steps:
            node = _folded(node, run, place)
        return node

    root = climb(inside[-1][0], to_root)
    shared = "".join(h for run, _ in to_root for h in run)
    proofs, folded = [], []
    for place, node in enumerate(leaves["received"]):
        siblings = []
        for level in inside[:-1]:
            begin = place - place % RUN
            run = level[begin : begin + RUN]
            del run[place - begin]
            siblings += run
            node, place = _folded(node, run, place - begin), place // RUN
        proofs.append(_hash([*siblings, shared]))
        folded.append(climb(node, to_root))
    out = leaves[["doc_id", "leaf"]].assign(subroot=climb(inside[-1][0], to_subroot), root=root, proof_sha256=proofs, folded_root=folded)
    return out.assign(verified=np.array(folded) == root)


def verify(docs: DataFrame, received: dict[str, str] | None = None, fields: Sequence[str] = FIELDS, slice_levels: int = SLICE_LEVELS) -> DataFrame:
    """Prove every row's place in the table's manifest, and check what was received against it.

    ``docs`` needs ``doc_id``, ``lang`` and the other ``fields``, which a leaf is
    hashed from; further columns are ignored. ``received`` names, for some
    fields, the column with the value that arrived; without it every row is
    checked as it is. Leaves stand in order of ``doc_id`` in their
    language's tree, rows that repeat an id by their hash. There is one
    tree for each language, a null one included; the languages themselves
    are few and their trees' roots are put in order by one task.

    Returns, per row, ``doc_id``, ``leaf``, ``subroot`` (its language's root),
    ``root``, ``proof_sha256`` (hash of the sibling nodes on the way up),
    ``folded_root`` (what the received row leads to) and ``verified``. Null and
    empty values hash differently. An empty table gives no rows.
    """
    arrived = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = docs.select("doc_id", "lang", leaf_hash([F.col(f) for f in fields]).alias("leaf"), leaf_hash(arrived).alias("received"))
    placed = stored(_placed(stored(leaves)))
    slices, levels = _grown(_tops_of_slices(placed, slice_levels))
    subroots = slices.where("size = 1").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "hash")
    trees = subroots.count()
    upper, upper_levels = _grown(subroots.select("tree", "at", F.lit(trees).cast("long").alias("size"), "hash"))

    begin = slices.where("level = 0").select(F.col("tree").alias("slice_tree"), F.col("at").alias("slice"), "tree", "at", "size")
    in_upper = begin.select("slice_tree", "slice", F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("size"))
    at = ["tree", "level", "at"]
    beside = _missing(begin, levels).join(slices.select(*at, "hash"), at).withColumn("upper", F.lit(False))
    above = _missing(in_upper, upper_levels).join(upper.select(*at, "hash"), at).withColumn("upper", F.lit(True))
    fetched = beside.union(above).select(F.col("slice_tree").alias("tree"), "slice", "upper", "level", "own", "at", "hash")

    # Ids travel as text, because pandas would round large numbers beside a null.
    rows = placed.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("slice", F.expr(f"at div {RUN**slice_levels}")).withColumn("trees", F.lit(trees))
    columns = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proved = rows.groupBy("tree", "slice").cogroup(fetched.groupBy("tree", "slice")).applyInPandas(lambda leaves, nodes: _proofs(leaves, nodes, slice_levels), columns)
    return proved.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
