"""Web archives: writing, normalising and reading WARC files.

An archive that was compressed as one gzip stream can only be read from its start.
``normalise`` inflates such a file once, rewrites each record as a gzip member of its
own, and keeps an index of where each member lies beside the new files. Readers then
fetch any record by its offset.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.files import Reader, new_file, resolve
from citypulse.sources.lake import materialize

END = "\r\n"
CHUNK = 1 << 20
INDEX = "record_id string, record_type string, path string, offset long, length long"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a column in upper-case base32, as WARC digests are written."""
    hexed = F.sha1(data)
    # 10 hex digits hold 40 bits, which are 8 digits to the base of 32.
    parts = [F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> None:
    """Write one WARC record per page, each file of ``folder`` being one gzip stream.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest
    key is stored as a response; the others become revisit records that refer to it.
    Null payloads count as empty, and null keys and addresses are written as empty.
    """
    rows = pages.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"), F.col(key).alias("k"),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]+", " ").alias("url"), F.coalesce(payload, F.lit("")).alias("payload"),
    ).select("*", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload").cast("binary")).alias("digest"))
    repeated = materialize(
        rows.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes")
        .agg(F.max("k").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("k"))
    length = F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")
    header = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "id", F.lit(">")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        # A revisit has no payload of its own; this extension field keeps the size of what it stands for.
        F.concat(F.lit("Payload-Length: "), F.col("bytes").cast("string")),
        F.concat(F.lit("Content-Length: "), length),
    )
    # The text writer ends each row with a line feed, the last byte of a record.
    record = F.concat(header, F.lit(2 * END), F.when(revisit, "").otherwise(F.col("payload")), F.lit(END + "\r"))
    (
        rows.join(repeated, ["digest", "bytes"], "left").select(record)
        .write.option("compression", "gzip").option("lineSep", "\n").text(folder)
    )


def fields(header: bytes) -> dict[str, str]:
    """The named fields of a record header, names in lower case."""
    lines = header.decode("utf-8", "replace").split(END)[1:]
    return {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in lines) if n}


def inflate(stream) -> Iterator[bytes]:
    """Chunks of a gzip stream of one member or more; a stream that stops within a member is an error."""
    member, begun = zlib.decompressobj(31), False
    while data := stream.read(CHUNK):
        # Zeros may fill the space between members.
        while data := data if begun else data.lstrip(b"\0"):
            begun = True
            yield member.decompress(data, CHUNK)
            while member.unconsumed_tail:
                yield member.decompress(member.unconsumed_tail, CHUNK)
            data = member.unused_data
            if member.eof:
                member, begun = zlib.decompressobj(31), False
    if begun:
        raise ValueError("an archive ends inside its compressed stream")


def records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """(header, block) of each record of an inflated archive; holds one record at a time."""
    held = bytearray()

    def grown() -> bool:
        part = next(chunks, None)
        if part is not None:
            held.extend(part)
        return part is not None

    while True:
        seen = 0
        while (at := held.find(b"\r\n\r\n", seen)) < 0:
            seen = max(0, len(held) - 3)
            if not grown():
                if held.strip():
                    raise ValueError("an archive ends inside a record header")
                return
        header = bytes(held[:at])
        end = at + 4 + int(fields(header)["content-length"])
        while len(held) < end + 4:
            if not grown():
                raise ValueError("an archive ends inside a record")
        yield header, bytes(held[at + 4 : end])
        del held[: end + 4]


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Rewrite the archives under a path with one gzip member a record; returns the index.

    Each file is streamed once, so its size is not limited by memory. The index
    (record_id, record_type, path, offset, length) is also kept under ``folder``.
    Damaged archives raise ValueError.
    """

    def rewrite(batches):
        for b in batches:
            for source in b.column(0).to_pylist():
                rows, offset = [], 0
                system, inner = resolve(source)
                with system.open_input_stream(inner, compression=None) as stream, new_file(f"{folder}/records", ".warc.gz") as (path, out):
                    for header, block in records(inflate(stream)):
                        member = zlib.compressobj(6, wbits=31)
                        data = b"".join(map(member.compress, (header, b"\r\n\r\n", block, b"\r\n\r\n"))) + member.flush()
                        out.write(data)
                        named = fields(header)
                        rows.append((named.get("warc-record-id"), named.get("warc-type"), path, offset, len(data)))
                        offset += len(data)
                        if len(rows) == 10_000:
                            yield _index_rows(rows)
                            rows = []
                yield _index_rows(rows)

    listed = spark.read.format("binaryFile").load(archives).select("path")
    listed.mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in INDEX.split(", ")])


RECORD = (
    "record_id string, record_type string, refers_to string, url string, payload binary, "
    "payload_bytes long, payload_digest string"
)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, in any order and selection.

    payload is null for revisits; their payload_bytes and payload_digest are those of
    the payload they refer to. Those of responses are taken from the payload itself.
    """

    def read(batches):
        reader = Reader()
        for b in batches:
            rows = []
            for at in zip(*(b.column(n).to_pylist() for n in ("path", "offset", "length")), strict=True):
                ((header, block),) = records(iter([zlib.decompress(reader.read(*at), 31)]))
                f = fields(header)
                if f["warc-type"] == "revisit":
                    what = None, int(f["payload-length"]), f["warc-payload-digest"].removeprefix("sha1:")
                else:
                    what = block, len(block), base64.b32encode(hashlib.sha1(block).digest()).decode()
                rows.append((f["warc-record-id"], f["warc-type"], f.get("warc-refers-to"), f.get("warc-target-uri"), *what))
            kinds = [*[pa.string()] * 4, pa.binary(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                [f.split()[0] for f in RECORD.split(", ")],
            )
        reader.close()

    return index.mapInArrow(read, RECORD)
