from collections import Counter

import pytest
from pyspark.sql import functions as F

from citypulse.llm.mixing import count_words, mix, place, source_targets, split_quotas


def plain_targets(sizes, weights=(1, 2, 3), cap=3):
    """Shares by weight, full sources taken out one by one."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > cap * sizes[s] or not sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = cap * sizes[s]
            open_.discard(s)
        left = sum(sizes.values()) - sum(target.values())
    return target


def corpus(spark):
    """Made-up sources: one with most rows, small ones, a null one and one without words."""
    sources = ["b"] * 400 + ["a"] * 90 + ["é"] * 60 + [None] * 50 + ["c"] * 4 + ["Z"] * 3
    rows = [(i, " ".join(["w"] * (0 if s == "Z" else 1 + i * 7 % 50)), s, 1, "x") for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shards int, number string")


def test_mix_meets_its_targets(spark):
    docs = corpus(spark).withColumn("size", count_words("text"))
    got = place(docs, docs, block_words=300).select("doc.*", "source_size", "target", F.col("shards").alias("s")).collect()
    assert len(got) == docs.count()
    sizes = Counter()
    for r in got:
        sizes[r.source] += r["size"]
    targets = plain_targets(sizes)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(targets[source])
        assert abs(sum(r["size"] * len(r.s) for r in own) - targets[source]) <= 50
    assert max(len(r.s) for r in got) == 3
    again = place(docs.repartition(3), docs.repartition(5), block_words=300).select("doc.doc_id", "shards").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.s) for r in got)


def test_mixed_rows_keep_their_columns(spark):
    docs = corpus(spark)
    mixed = mix(docs, block_words=300)
    assert mixed.columns == docs.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    sized = docs.withColumn("size", count_words("text"))
    want = {r[0]: r[1] for r in place(sized, sized, block_words=300).select("doc.doc_id", F.size("shards")).collect() if r[1]}
    assert counts == want


def test_quotas_are_split_exactly_and_by_chance(spark):
    quotas = {0: 5000, 1: 3000, 2: 0, 3: 7}
    got = split_quotas(spark.createDataFrame(list(quotas.items()), "number int, quota long"), 4).collect()
    shards, sources = Counter(), Counter()
    for shard, number, n in got:
        shards[shard] += n
        sources[number] += n
    assert sources == {k: v for k, v in quotas.items() if v}
    assert len(shards) == 16 and max(shards.values()) - min(shards.values()) <= 1
    first = [n for _, number, n in got if number == 0]
    mean = sum(first) / 16
    # A multivariate-hypergeometric count here has variance 110; 16 draws stay within these bounds.
    assert 25 < sum((n - mean) ** 2 for n in first) / 15 < 330


def test_shards_grow_with_the_corpus(spark):
    docs = corpus(spark).withColumn("size", count_words("text"))
    placed = place(docs, docs, block_words=50, shard_words=100)
    words = docs.agg(F.sum("size")).first()[0]
    shards = placed.select(F.explode("shards").alias("s")).agg(F.countDistinct("s"), F.max("s")).first()
    assert words / 100 <= shards[1] + 1 < 2 * words / 100
    assert shards[0] > 32


def test_nothing_to_mix(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(none).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert mix(blank).count() == 0


def test_words_end_at_ascii_space_only(spark):
    texts = [(None,), ("",), (" a\x0bb\x1cc d\n",), ("x" * 100_000,)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(count_words("t")).collect()] == [0, 0, 2, 1]


def test_targets_of_one_source(spark):
    one = spark.createDataFrame([("a", 10), ("a", 5)], "source string, size long")
    assert source_targets(one).select("target").first()[0] == pytest.approx(15)
