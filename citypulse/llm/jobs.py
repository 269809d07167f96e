"""Corpus jobs over stored tables: each takes (spark, root) and returns a DataFrame.

``root`` holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as ``<name>.parquet``.
Tokenizer definitions are read from the folder in TOKENIZER_DIR, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import exact_dedup, main_text, mixing, packing, personal_data, simhash, token_files, toxicity, vector_search, warc
from citypulse.session import workspace
from citypulse.sources.lake import materialize
from citypulse.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.group_near_copies(table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its equals stays."""
    return exact_dedup.mark_copies(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back.

    One row per page: page_id, payload_bytes, payload_digest, record_type, and refers_to,
    the page that holds the payload of a revisit.
    """
    folder = workspace(spark, "web-archive")
    warc.write_archives(table(spark, root, "pages"), f"{folder}/streams")
    records = warc.read_archives(warc.normalise(spark, f"{folder}/streams", folder))
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document.

    base_sha256 covers the spans found by pattern; spans lists these and the model's.
    """
    found = personal_data.find(table(spark, root, "documents"), personal_data.train(spark))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    everything = F.array_sort(F.concat("base", "added"), personal_data.by_place)
    return found.select(
        "doc_id", *[count(k) for k in personal_data.KINDS],
        F.sha2(personal_data.write_spans(F.col("base")), 256).alias("base_sha256"),
        personal_data.write_spans(everything).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by integer inner product."""
    return vector_search.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records and read them back: place, length and checksum of each."""
    index = token_files.write_token_files(
        table(spark, root, "documents"), workspace(spark, "token-records"), tokenizer("byte_bpe_50k.json")
    )
    return token_files.read_token_files(index).select(
        F.col("id").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with their targets."""
    sized = materialize(
        table(spark, root, "documents").select("doc_id", "source", mixing.count_words("text").alias("size")), "document-sizes"
    )
    return mixing.place(sized, sized).select(
        "doc.doc_id", "doc.size", "source_size", "target",
        (F.col("doc.size") * F.size("shards")).alias("taken"), "shards",
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def held_out(key: str = "doc_id"):
    """A fifth of all keys, on which classifiers are judged and never trained."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str, max_rows: int = 16_000) -> toxicity.Model:
    labels = table(spark, root, "labels").where(~held_out())
    return toxicity.fit(toxicity.draw_texts(table(spark, root, "documents"), labels, max_rows))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; held_out marks those whose labels the model never saw."""
    scored = table(spark, root, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity_model(spark, root).score()(F.col("text")).alias("score")
    )
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text.extract_text(table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
