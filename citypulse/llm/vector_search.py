"""Exact top-k search over vectors, block by block, stopping when no block can matter.

Components are quantised to integers and play the part of terms. Vectors are cut
into ranges; each range keeps the largest and smallest value of every term, which
bound the score of any of its members. A query visits ranges in descending order
of that bound, scores all members of a range at once, and stops when the next
bound lies below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.sources.lake import materialize

PAIRS = "query_id long, vec_id long, score long"


def usable(vector: str):
    """True for vectors without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def search_ranges(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, width: int = 256,
    visited: list[int] | None = None,
) -> list[tuple[int, int, int]]:
    """The best ``k`` (query id, id, score) per query; ties go to the smaller id.

    A vector is no match for the query with its own id. Integer scores are exact. The numbers
    of queries that were scored against a range are added to ``visited``.
    """
    # Products in floating point are exact below 2**53 and much faster.
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if most < 2**53 else np.int64
    # Alike vectors in one range give tight bounds: order by the signs of the leading components.
    lead = vectors[:, :16] > 0
    order = np.lexsort((ids, lead @ (1 << np.arange(lead.shape[1])[::-1])))
    vectors, ids, queries = vectors[order].astype(kind), ids[order], queries.astype(kind)
    starts = np.arange(0, len(ids), width)
    above = np.maximum.reduceat(vectors, starts).T
    below = np.minimum.reduceat(vectors, starts).T
    bounds = np.maximum(queries, 0) @ above + np.minimum(queries, 0) @ below
    turns = np.argsort(-bounds, axis=1, kind="stable")
    worst = np.iinfo(np.int64).min + 1  # its negative still fits
    top_score = np.full((len(queries), k), worst)
    top_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        at = turns[active, turn]
        open_ = bounds[active, at] >= top_score[active, -1]
        active, at = active[open_], at[open_]
        if not len(active):
            break
        if visited is not None:
            visited.append(len(active))
        for block in np.unique(at):
            rows = active[at == block]
            part = slice(starts[block], starts[block] + width)
            scores = (queries[rows] @ vectors[part].T).astype(np.int64)
            names = np.broadcast_to(ids[part], scores.shape)
            scores[names == query_ids[rows, None]] = worst
            both, named = np.hstack([top_score[rows], scores]), np.hstack([top_id[rows], names])
            best = np.lexsort((named, -both), axis=1)[:, :k]
            top_score[rows] = np.take_along_axis(both, best, 1)
            top_id[rows] = np.take_along_axis(named, best, 1)
    return [
        (int(q), int(i), int(s))
        for q, found, scores in zip(query_ids, top_id, top_score, strict=True)
        for i, s in zip(found, scores, strict=True) if s != worst
    ]


def nearest(
    vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0, key: str = "vec_id", vector: str = "embedding",
    shard: int = 32_768, batch: int = 4096,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    ``is_query`` is a condition on the rows of ``vectors``; candidates are all rows but
    the query's own. Components x become floor(scale * x). Returns query_id, rank,
    vec_id, score; ties go to the smaller id, and a query with fewer than ``k``
    candidates gets all. Vectors that are null or hold a null or non-finite component
    take no part, nor do rows without a key; only vectors of a query's length are its candidates. A query
    whose row is repeated asks once, with its smallest vector; repeated candidates each count. Shards of
    about ``shard`` vectors meet batches of about ``batch`` queries in tasks of bounded
    size, and each hands on its best ``k`` only.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = materialize(
        vectors.where(F.col(key).isNotNull() & usable(vector)).select(
            F.col(key).alias("id"), whole.alias("v"), F.size(vector).alias("n"), is_query.alias("asks")
        ), "search-vectors",
    )
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, batches = -(-total // shard) or 1, -(-asked // batch) or 1
    spread = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    offered = rows.select("*", deal(shards).alias("shard"), F.explode(spread(batches)).alias("batch"), F.lit(False).alias("query"))
    once = rows.where("asks").groupBy("id").agg(F.min(F.struct("v", "n")).alias("row")).select("id", "row.v", "row.n", F.lit(True).alias("asks"))
    asking = once.select("*", F.explode(spread(shards)).alias("shard"), deal(batches).alias("batch"), F.lit(True).alias("query"))
    together = ["n", "shard", "batch"]

    def search(group: pa.Table) -> pa.Table:
        flags = group["query"].to_numpy(zero_copy_only=False)
        ids = group["id"].to_numpy()
        flat = group["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        table = flat.reshape(len(ids), -1)
        found = []
        if flags.any() and not flags.all() and table.shape[1]:
            found = search_ranges(table[flags], ids[flags], table[~flags], ids[~flags], k)
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
        return pa.Table.from_arrays(columns, ["query_id", "vec_id", "score"])

    best = offered.unionByName(asking).groupBy(*together).applyInArrow(search, PAIRS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
