import math
import random

import numpy as np
from pyspark.sql import functions as F

from citypulse.llm.vector_search import nearest, search_ranges


def test_equals_brute_force(spark):
    """Vectors with ties, copies, another length, and parts that are missing or not finite."""
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.5, -0.26, 0.0, 0.1, 0.77]) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[50][1]) for i in range(30)]
    rows += [(1000, None), (1050, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1100, [math.nan] * 6), (1150, [math.inf] * 6), (1200, [1.0, 2.0]), (1201, [3.0, 1.0]), (1250, []), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in
             ((r.vec_id, r.embedding) for r in vectors.collect()) if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    for options in ({}, {"shard": 60, "batch": 3}):
        got = nearest(vectors, F.col("vec_id") % 50 == 0, **options).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_large_components_stay_exact(spark):
    rows = [(i, [float(1 << 22) + i, 1.0]) for i in range(0, 60, 10)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=1).first()
    assert tuple(got) == (0, 1, 50, 2**30 * (2**30 + 256 * 50) + 65536)


def test_no_vectors(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).count() == 0


def test_a_repeated_query_asks_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)] + [(50, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [2.0, 0.0]), (8, [8.0, 1.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 50).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 8), (2, 8), (3, 7), (4, 6), (5, 5)]


def test_blocks_below_the_best_are_skipped():
    """Made-up clusters: most blocks hold vectors that point away from the query."""
    draw = np.random.default_rng(1)
    centres = draw.choice([-200, 200], (16, 32))
    vectors = np.repeat(centres, 512, axis=0) + draw.integers(-9, 10, (16 * 512, 32))
    ids, visited = np.arange(len(vectors)), []
    got = search_ranges(centres[:4], -1 - np.arange(4), vectors, ids, 5, visited=visited)
    scores = centres[:4] @ vectors.T
    want = [(-1 - q, int(i), int(scores[q, i])) for q in range(4) for i in np.lexsort((ids, -scores[q]))[:5]]
    assert got == want and sum(visited) <= 4 * 4  # of 4 * 32 blocks
