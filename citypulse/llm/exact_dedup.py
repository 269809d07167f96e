"""Exact duplicates, with frequent texts taken out before the shuffle.

A text that fills a large share of a corpus would send all its rows to one task.
The Misra-Gries summary (``freqItems``) names every digest that can have more
than a given share of the rows. These candidates are counted, and those that
really are frequent (at most ``1 / support`` digests, whatever the size of the
corpus) are broadcast and settle their rows where they lie. The others, each of
bounded share, are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from citypulse.sources.lake import materialize


@F.pandas_udf(StringType())
def folded_sha256(text: pd.Series) -> pd.Series:
    """SHA-256 in hex of each text in UTF-8 with A-Z lower-cased; null counts as empty."""
    folded = pc.ascii_lower(pa.Array.from_pandas(text, type=pa.string()))
    return pd.Series([hashlib.sha256((t or "").encode()).hexdigest() for t in folded.to_pylist()])


def mark_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", support: float = 0.001
) -> DataFrame:
    """One row per document saying which of its equals stays.

    Texts are equal if they are identical after lower-casing A-Z only; null is
    equal to the empty text. The row with the largest ``key`` stays. Returns
    key, keep_id, group_size, kept, text_sha256; other columns of ``docs`` are
    not read. Rows that repeat a key and text share a verdict; a row without a key
    stays only if none of its equals has one. An empty table gives none.
    """
    digests = materialize(
        docs.select(F.col(key), folded_sha256(F.col(text)).alias("text_sha256")), "text-digests"
    )
    group = [F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = digests.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    frequent = materialize(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(*group)
        .where(F.col("group_size") >= support * digests.count()),
        "frequent-digests",
    )
    settled = digests.join(F.broadcast(frequent), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = digests.join(F.broadcast(frequent), "text_sha256", "left_anti").select(
        "*", *[c.over(same).alias(n) for c, n in zip(
            (F.max(key), F.count(F.lit(1))), ("keep_id", "group_size"), strict=True)]
    )
    return settled.unionByName(others).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each different text, columns unchanged.

    It is the row that ``mark_copies`` keeps; of rows that repeat both key and text,
    the first in order of their JSON form.
    """
    verdicts = materialize(
        mark_copies(docs, key, text, **options).groupBy(F.col(key).alias("k"), F.col("text_sha256").alias("digest"))
        .agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1"),
        "copy-verdicts",
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("id"), folded_sha256(F.col(text)).alias("own"))
    same = F.col("id").eqNullSafe(F.col("k")) & (F.col("own") == F.col("digest"))
    single = rows.join(verdicts, same, "left_anti").select("doc.*")
    if verdicts.where("kept").isEmpty():  # no row repeats another's key and text
        return single
    repeated = (
        rows.join(verdicts.where("kept"), same, "left_semi")
        .groupBy("id", "own").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    )
    return single.union(repeated.select("doc.*"))
