"""Near-duplicate documents: SimHash fingerprints searched with BK-trees.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree on all but
``radius`` of any ``blocks`` groups of bits. Every fingerprint is therefore filed
under each choice of ``blocks - radius`` groups, and links can only join members
of one bucket. A bucket is cut into shards of bounded size. The tree of each
shard is sent to the members of every later shard of the bucket, and searched
along those edges whose distance can still lead to a fingerprint within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.graph import components
from citypulse.sources.lake import materialize

SEED = 42
SLICE = 100_000  # shingles whose bits are counted at a time


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The SimHash of a text over its word shingles, repeats included.

    A-Z is lower-cased and words are split at ASCII white space. Fewer words than
    a shingle holds make one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.array([digest(s, SEED) for s in shingles], np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self):
        self.root = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = (value, item, {})
            return
        node = self.root
        while True:
            edge = (node[0] ^ value).bit_count()
            if edge not in node[2]:
                node[2][edge] = (value, item, {})
                return
            node = node[2][edge]

    def within(self, value: int, radius: int) -> list[int]:
        """Items whose fingerprints differ from ``value`` in at most ``radius`` bits."""
        found, stack = [], [self.root] if self.root else []
        while stack:
            known, item, children = stack.pop()
            d = (known ^ value).bit_count()
            if d <= radius:
                found.append(item)
            if children:
                stack.extend(c for edge, c in children.items() if d - radius <= edge <= d + radius)
        return found


def link_bucket(own: list[tuple], others: list[tuple], radius: int) -> list[tuple[int, int]]:
    """Links (node, smaller node) that connect what lies within the radius.

    ``own`` are (fingerprint, node) of one shard; ``others`` those of a later shard,
    or nothing if the shard is searched for links inside itself.
    """
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree = BKTree()
    for value, node in own:
        if not others:
            for near in tree.within(value, radius):
                a, b = top(near), top(node)
                parent[max(a, b)] = min(a, b)
        tree.add(value, node)
    for value, node in others:
        for near in tree.within(value, radius):
            a, b = top(near), top(node)
            parent[max(a, b)] = min(a, b)
    return [(x, top(x)) for x in parent if top(x) != x]


def bucket_keys(value: str, blocks: int, radius: int):
    """Column with an array of bucket keys for the fingerprint in column ``value``."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, blocks - radius)]
    return F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col(value).bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(chosen)
    ])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def group_near_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = 3,
    radius: int = 3,
    blocks: int = 5,
    shard: int = 1024,
) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits), component_id.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest key reachable over links, the own one included.
    ``blocks`` only sets the size of the buckets (5: a bucket per 2**25 bit
    patterns), never which links are found. Null and empty texts have fingerprint
    0 and link like others. Documents without a key take the component of those with
    their fingerprint, or none. Other columns of ``docs`` are not read.
    """

    def prints(batches):
        for b in batches:
            values = [_signed(fingerprint(t, words_per_shingle)) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values, pa.int64())], ["id", "value"])

    def links(batches):
        kept, current, found = ([], []), None, []
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if row[:4] != current:
                    found += link_bucket(*kept, radius)
                    kept, current = ([], []), row[:4]
                kept[row[4]].append((row[5] % (1 << 64), row[6]))
            yield _as_batch(found)
            found = []
        yield _as_batch(link_bucket(*kept, radius))

    marked = materialize(docs.select(F.col(key).alias("id"), text).mapInArrow(prints, "id long, value long"), "fingerprints")
    nodes = marked.groupBy("value").agg(F.min("id").alias("node"))
    filed = nodes.where("node is not null").select("value", "node", F.explode(bucket_keys("value", blocks, radius)).alias("k")).select(
        "k.*", "value", "node"
    )
    # Buckets of one hold no link. Larger ones are dealt over shards of bounded size.
    shards = (
        filed.groupBy("choice", "bits").count().where("count > 1")
        .select("choice", "bits", F.ceil(F.col("count") / shard).alias("shards"))
    )
    own = F.pmod(F.xxhash64("value"), "shards")
    pairs = (
        filed.join(shards, ["choice", "bits"])
        .select("*", own.alias("own"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("other"))
        .select(
            "choice", "bits", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("probe"),
            (F.col("own") > F.col("other")).cast("int").alias("side"), "value", "node",
        )
    )
    at = ["choice", "bits", "tree", "probe"]
    edges = pairs.repartition(*at).sortWithinPartitions(*at).mapInArrow(links, "a long, b long")
    linked = components(edges).withColumnRenamed("node", "linked")
    classes = nodes.join(linked, F.col("node") == F.col("linked"), "left").select(
        "value", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(classes, "value").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(ends, ["a", "b"])


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest key.

    Rows that repeat a key, or have none, go or stay together: they go if all are copies.
    """
    copy = ~F.col(key).eqNullSafe(F.col("component_id"))
    dropped = group_near_copies(docs, key, text, **options).groupBy(F.col(key).alias("k")).agg(F.bool_and(copy).alias("copy"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("own"))
    return rows.join(dropped.where("copy"), F.col("own").eqNullSafe(F.col("k")), "left_anti").select("doc.*")
