"""Exact search for the vectors with the highest inner products.

Distances to a set of pivot vectors are computed once for every vector. The
difference of two vectors' distances to a pivot is a lower bound of the
distance between them, and so gives an upper bound of their inner product.
Candidates are evaluated from the best bound down, until no bound can reach
the worst result kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import stored

PIVOTS = 48
#: Queries and candidates that one task compares; both bound its memory.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
SCALE = 1024
STEP = 512  # candidates evaluated between two looks at the bounds


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, each component as floor(scale * x).

    Vectors that are null or hold null or non-finite components are left out,
    and so are rows with a null id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("vector"))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype("int64")


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query within one block."""
    q, x, ids = _matrix(queries["vector"]), _matrix(rows["vector"]), rows["vec_id"].to_numpy()
    q_far, x_far = np.stack(queries["far"].to_numpy()), np.stack(rows["far"].to_numpy())
    q_square, x_square = (q.astype("float64") ** 2).sum(1), (x.astype("float64") ** 2).sum(1)
    exact = np.abs(q).max(initial=1) * float(np.abs(x).max(initial=1)) * q.shape[1] < 2**53
    q_calc, x_calc = (q.astype("float64"), x.astype("float64")) if exact else (q, x)
    out = []
    for i, own in enumerate(queries["vec_id"]):
        apart = np.abs(x_far - q_far[i]).max(axis=1)
        bound = (q_square[i] + x_square - apart**2) / 2
        bound += 1e-6 * (1 + q_square[i] + x_square)  # rounding must not hide a candidate
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != own]
        best, best_ids = np.empty(0, "int64"), np.empty(0, "int64")
        for at in range(0, len(order), STEP):
            if len(best) == k and bound[order[at]] < best[-1]:
                break
            some = order[at : at + STEP]
            best = np.concatenate([best, (x_calc[some] @ q_calc[i]).astype("int64")])
            best_ids = np.concatenate([best_ids, ids[some]])
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
        out.append(pd.DataFrame({"query_id": own, "vec_id": best_ids, "score": best}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long) of one
    length. A query's own id is no candidate. Ties go to the smaller id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; a query
    with fewer candidates has fewer rows, and an empty table gives none.
    Repeated rows are candidates of their own.
    """
    vectors = stored(vectors)
    n, n_queries = vectors.count(), queries.count()
    marks = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toPandas()
    pivot = _matrix(marks["vector"]).astype("float64") if len(marks) else np.zeros((1, 1))

    @F.pandas_udf("array<double>")
    def distances(rows: pd.Series) -> pd.Series:
        x = _matrix(rows).astype("float64")
        square = (x**2).sum(1)[:, None] + (pivot**2).sum(1) - 2 * x @ pivot.T
        return pd.Series(list(np.sqrt(np.maximum(square, 0))))

    q_blocks, x_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row once for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own_blocks))
        rows = rows.select("vec_id", "vector", distances("vector").alias("far"), block.alias(own))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    left = dealt(queries, "q", q_blocks, "x", x_blocks).groupBy("q", "x")
    right = dealt(vectors, "x", x_blocks, "q", q_blocks).groupBy("q", "x")
    result = "query_id long, vec_id long, score long"

    def compare(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _best(some, rows, k)

    found = left.cogroup(right).applyInPandas(compare, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
