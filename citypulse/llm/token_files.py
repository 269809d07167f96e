"""Token ids in files of length-delimited binary records, with an offset index.

A record frames one document's ids:

    length of the data   8 bytes, little-endian unsigned
    checksum of those    4 bytes
    data                 width of an id (1 byte), then the ids, little-endian unsigned
    checksum of the data 4 bytes

Checksums are CRC-32, rotated and offset ("masked") so that data which holds
checksums itself stays protected. Ids take 2 bytes where the vocabulary allows it
and else 4. The index has a row per record and is a table of its own, so readers
can take records in any order, such as a shuffled one, without scanning the files.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.encoding import encoder, load
from citypulse.llm.files import Reader, new_file

INDEX = "id long, part int, tokens_before long, n_tokens long, path string, offset long, length long"


AT_ONCE = 500  # records that a reader holds


def masked_crc32(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray, width: int) -> bytes:
    """One record holding ``ids`` at ``width`` bytes an id."""
    data = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc32(length)), data, struct.pack("<I", masked_crc32(data))))


def unframe(record: bytes) -> np.ndarray:
    """The ids of one record as unsigned 32-bit numbers; raises ValueError if it is damaged."""
    length, data = record[:8], record[12:-4]
    sums = record[8:12], record[-4:]
    if len(record) < 17 or struct.unpack("<Q", length)[0] != len(data) or any(
        struct.unpack("<I", s)[0] != masked_crc32(d) for s, d in zip(sums, (length, data), strict=True)
    ):
        raise ValueError("damaged token record")
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write every document's ids in ascending order of ``key``; returns the index.

    ``tokenizer`` is the path of a tokenizer definition; ``end_id`` closes each
    document. Null texts count as empty and hold the end id alone. The index has
    id (the key), start (ids of all documents before), n_tokens, path, offset and
    length. Rows that repeat a key stand side by side, ordered by text. An empty
    table gives an empty index.
    """
    definition = load(tokenizer)

    def write(batches):
        encode = encoder(definition)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, before, offset = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        with new_file(f"{folder}/records", ".rec") as (path, out):
            for b in batches:
                rows = []
                for i, coded in zip(b.column(0).to_pylist(), encode.encode_all(b.column(1)), strict=True):
                    ids = np.frombuffer(coded + end, "<u4")
                    record = frame(ids, width)
                    out.write(record)
                    rows.append((i, part, before, len(ids), path, offset, len(record)))
                    before, offset = before + len(ids), offset + len(record)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW, strict=True)], names
                )

    names = [f.split()[0] for f in INDEX.split(", ")]
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("t"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "t")
    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )
    # One row for each file.
    return index.join(F.broadcast(starts), "part").select(
        "id", (F.col("part_start") + F.col("tokens_before")).alias("start"), "n_tokens", "path", "offset", "length"
    )


_ARROW = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def read_token_files(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, checked: id, start, ids (array of long), ids_crc32.

    ids_crc32 covers the ids as little-endian unsigned 32-bit numbers. Rows may
    come in any order and selection.
    """

    def read(batches):
        reader = Reader()
        for b in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
            at = {n: b.column(n).to_pylist() for n in ("path", "offset", "length")}
            found = [unframe(reader.read(*x)) for x in zip(*at.values(), strict=True)]
            lists = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, found)], dtype=np.int32),
                np.concatenate(found).astype(np.int64),
            )
            sums = pa.array([zlib.crc32(x.tobytes()) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("start"), lists, sums], ["id", "start", "ids", "ids_crc32"]
            )
        reader.close()

    return index.mapInArrow(read, "id long, start long, ids array<long>, ids_crc32 long")
