"""Mixing sources to target weights, exactly and without replacement.

Documents of a source are dealt into blocks by a hash of their key. A source that
must supply more words than it has repeats all its blocks; the part that remains
comes from a prefix of its blocks in random order, cut inside the last block. So
each source has an exact quota of blocks. A splitting tree then hands the quotas
to the output shards: each node halves its quotas by a multivariate-hypergeometric
draw, which is how counts fall when a shuffled deck is cut. Blocks are drawn in a
random order to fill the quotas, disjoint by construction, and rows are shuffled
inside their shard only. Every random choice is a hash, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.sources.lake import materialize

WORD = r"[^\x20\x09-\x0D]+"
SEED = "mix"


def count_words(text: str | Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _uniform(*parts) -> Column:
    """A number from 0 to 1 that depends on ``parts`` only."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, block_words: int = 100_000
) -> DataFrame:
    """Per source: number, source_size, target and blocks.

    ``weights`` repeat over the sources in code-point order, null last. Targets
    share the size of the corpus by weight, but stop at ``cap`` times their
    source's size, and what is cut off is shared by weight among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    share = F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1)
    # In ascending order of the level at which they are full, full sources come first.
    everyone = Window.partitionBy()
    earlier = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    free = ~F.col("full")
    shared = (
        F.sum("source_size").over(everyone) - F.sum(F.when(free, 0.0).otherwise(F.col("most"))).over(everyone)
    ) / F.sum(F.when(free, F.col("weight"))).over(everyone)  # null if no source is free
    return (
        sources.withColumn("number", number)
        .withColumn("weight", share)
        .withColumn("most", cap * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("full", F.col("full_at") <= level)
        .withColumn("target", F.when(free, F.col("weight") * shared).otherwise(F.col("most")))
        .select(
            "source", "number", "source_size", "target",
            F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).alias("blocks"),
        )
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hypergeometric(good: Column, bad: Column, draws: Column, *at: Column) -> Column:
    """How many of ``draws`` balls from good + bad are good, drawn by the hash of ``at``.

    Walks from the likeliest count outwards, each weight following from the last,
    and lets each count replace the chosen one with its share of the weight so far.
    """
    mode = F.floor((draws + 1) * (good + 1) / (good + bad + 2))
    far = F.ceil(10 * F.sqrt(F.least(draws, good))) + 10

    def walk(start: Column, counts: Column, ratio) -> Column:
        def step(acc: Column, x: Column) -> Column:
            weight = acc["weight"] * ratio(x)
            total = acc["total"] + weight
            return F.struct(
                weight.alias("weight"), total.alias("total"),
                F.when(_uniform(*at, x) * total < weight, x).otherwise(acc["pick"]).alias("pick"),
            )

        return F.aggregate(counts, start, step)

    def between(first: Column, last: Column, by: int) -> Column:
        there = first <= last if by > 0 else first >= last
        return F.when(there, F.sequence(first, last, F.lit(by).cast("long"))).otherwise(
            F.array().cast("array<bigint>")
        )

    most, fewest = F.least(good, draws), F.greatest(F.lit(0).cast("long"), draws - bad)
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("total"), mode.alias("pick"))
    up = walk(start, between(mode + 1, F.least(most, mode + far), 1),
              lambda x: (good - x + 1) * (draws - x + 1) / (x * (bad - draws + x)))
    again = _let(up, lambda u: F.struct(F.lit(1.0).alias("weight"), u["total"].alias("total"), u["pick"].alias("pick")))
    down = walk(again, between(mode - 1, F.greatest(fewest, mode - far), -1),
                lambda x: (x + 1) * (bad - draws + x + 1) / ((good - x) * (draws - x)))
    return down["pick"]


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal each source's quota over 2**levels shards: (shard, number, quota).

    ``quotas`` has number (0, 1, ...) and quota. Shards get equal totals, give or
    take one, and the counts of the sources in them are multivariate hypergeometric.
    Every sixth level is written, so that the plan stays small.
    """
    listed = F.array_sort(F.collect_list(F.struct("number", F.col("quota").cast("long").alias("quota"))))
    tree = quotas.agg(F.transform(listed, lambda x: x["quota"]).alias("q")).select(F.lit(0).cast("long").alias("shard"), "q")
    sum_of = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    for level in range(levels):
        def draw(acc: Column, good: Column) -> Column:
            got = _hypergeometric(
                good, acc["rest"] - good, acc["draws"], F.lit(level), F.col("shard"), F.size(acc["left"])
            )
            return _let(got, lambda n: F.struct(
                (acc["rest"] - good).alias("rest"), (acc["draws"] - n).alias("draws"),
                F.concat(acc["left"], F.array(n)).alias("left"),
            ))

        start = F.struct(
            F.col("total").alias("rest"), F.floor(F.col("total") / 2).alias("draws"),
            F.array().cast("array<bigint>").alias("left"),
        )
        tree = (
            tree.select("shard", "q", sum_of(F.col("q")).alias("total"))
            .select("shard", "q", F.aggregate("q", start, draw, lambda acc: acc["left"]).alias("left"))
            .select("shard", F.posexplode(F.array("left", F.zip_with("q", "left", lambda a, b: a - b))).alias("side", "q"))
            .select((2 * F.col("shard") + F.col("side")).alias("shard"), "q")
        )
        if level % 6 == 5:
            tree = materialize(tree, "quota-tree")
    return tree.select("shard", F.posexplode("q").alias("number", "quota")).where("quota > 0")


def place(
    docs: DataFrame, sized: DataFrame, key: str = "doc_id", source: str = "source", shard_words: int = 2_000_000, **options
) -> DataFrame:
    """Say how often each document enters the mix, and in which shards.

    ``sized`` has key, source and size for the whole corpus. Returns ``docs``, which
    must have those columns too, with source_size, target and shards (array of int,
    one entry a copy, empty if the mix leaves the document out). The number of shards
    is a power of two, so that each holds at most about ``shard_words`` words. No source
    gives more than half a document over or under its target, unless its largest
    document straddles the cut. Null sources form a source; sizes of 0 take no words.
    """
    slim = sized.select(F.col(key).alias("key"), F.col(source).alias("source"), "size")
    sources = materialize(source_targets(slim, **options), "mix-sources")
    words = sources.agg(F.sum("target")).first()[0] or 0
    levels = math.ceil(math.log2(max(1, words / shard_words)))
    block = F.pmod(F.xxhash64(F.lit(SEED), F.lit("block"), "key"), "blocks")
    order = F.xxhash64(F.lit(SEED), F.lit("order"), "key")

    by_source = slim.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    # Times that all blocks are taken, and the words still missing then.
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    rows = by_source.select("number", block.alias("block"), order.alias("order"), "size")
    shuffled = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(SEED), "number", "block"), "block")
    blocks = (
        rows.groupBy("number", "block").agg(F.sum("size").alias("words"))
        .join(sources.select("number", "source_size", "target", whole.alias("whole")), "number")
        .select(
            "number", "block", "words", "whole",
            (missing - F.sum("words").over(shuffled) + F.col("words")).alias("wanted"),
        )
    )
    blocks = materialize(blocks, "mix-blocks")
    # One block of each source is cut: its documents enter up to a place in random order.
    cut = blocks.where("wanted > 0 and wanted < words").select("number", "block", "wanted")
    inside = Window.partitionBy("number", "block").orderBy("order")
    limits = (
        rows.join(cut, ["number", "block"])
        .withColumn("middle", F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("number", "block")
        .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("order"))), F.lit(-(1 << 63))).alias("up_to"))
    )
    copies = F.col("whole") + (F.col("wanted") > 0).cast("long")
    drawn = blocks.where(copies > 0).select(
        "number", "block", F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("copy")
    )
    turn = Window.partitionBy("number").orderBy("copy", F.xxhash64(F.lit(SEED), "number", "block", "copy"), "block")
    drawn = drawn.select("*", F.row_number().over(turn).alias("turn"))
    quotas = split_quotas(drawn.groupBy("number").agg(F.count(F.lit(1)).alias("quota")).join(
        sources.select("number"), "number", "right").select("number", F.coalesce("quota", F.lit(0)).alias("quota")), levels)
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    turns = quotas.select("*", F.coalesce(F.sum("quota").over(earlier), F.lit(0)).alias("before")).select(
        "number", F.col("shard").cast("int").alias("shard"),
        F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("quota"))).alias("turn"),
    )
    taken = (
        drawn.join(turns, ["number", "turn"]).groupBy("number", "block")
        .agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("copies"))
        .join(limits, ["number", "block"], "left")
        .select("number", "block", F.col("copies.shard").alias("shards"), "up_to")
    )
    plan = materialize(taken, "mix-plan")

    packed = docs.select(
        F.struct("*").alias("doc"), F.col(key).alias("key"), F.col(source).alias("source")
    ).join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    packed = packed.select("doc", "source_size", "target", "number", block.alias("block"), order.alias("order"))
    enters = F.col("up_to").isNull() | (F.col("order") <= F.col("up_to"))
    shards = F.when(enters, F.col("shards")).otherwise(F.slice("shards", 1, F.size("shards") - 1))
    return packed.join(plan, ["number", "block"], "left").select(
        "doc", "source_size", "target", F.coalesce(shards, F.array().cast("array<int>")).alias("shards")
    )


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, as often as the mix takes them, shuffled.

    Columns are those of ``docs``. Rows of a shard stand together in random order.
    """
    sized = materialize(docs.select(key, source, count_words(F.col(text)).alias("size")), "document-sizes")
    placed = place(docs, sized, key, source, **options)
    return (
        placed.select("doc", F.explode("shards").alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(SEED), "shard", f"doc.{key}"))
        .select("doc.*")
    )
