"""Packing documents into training sequences of equal attention cost.

Attention over a document of n tokens costs about ``linear * n + n * n``. Sequences
of equal length can therefore cost very different amounts, and a training step
waits for the dearest. Each task packs the documents it holds, block by block:
it opens as many sequences as the tokens fill, takes pieces in descending length,
and gives each to the cheapest sequence that still has room. What fits nowhere
is cut to fill the gaps, so all those sequences are full. No rows are shuffled.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.encoding import encoder, load

PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def plan(lengths: list[int], size: int = 2048, linear: float = 4096.0) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these lengths: (document, start, length, sequence, offset) per piece.

    Every token lies in one piece. Sequences hold ``size`` tokens, but for the
    last ones, which hold what is left in powers of two and so need no padding.
    """
    total = sum(lengths)
    full, rest = divmod(total, size)
    pieces, todo, sequence = [], [], 0
    for doc, n in enumerate(lengths):
        whole = n - n % size
        for start in range(0, whole, size):
            pieces.append((doc, start, size, sequence, 0))
            sequence += 1
        if n > whole:
            todo.append((n - whole, doc, whole))
    open_from, count = sequence, full - sequence
    room, cost = np.full(count, size), np.zeros(count)
    left = []
    for n, doc, start in sorted(todo, key=lambda x: (-x[0], x[1])):
        best = int(np.argmin(np.where(room >= n, cost, np.inf))) if count else 0
        if not count or room[best] < n:
            left.append((n, doc, start))
            continue
        pieces.append((doc, start, n, open_from + best, size - int(room[best])))
        room[best] -= n
        cost[best] += linear * n + n * n
    gaps = [(open_from + int(s), size - int(room[s]), int(room[s])) for s in np.flatnonzero(room)]
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    gaps = [*((full + i, 0, p) for i, p in enumerate(powers)), *reversed(gaps)]
    for n, doc, start in left:
        while n:
            s, offset, free = gaps.pop()
            taken = min(n, free)
            pieces.append((doc, start, taken, s, offset))
            n, start = n - taken, start + taken
            if free > taken:
                gaps.append((s, offset + taken, free - taken))
    return pieces


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, linear: float = 4096.0,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``size`` tokens.

    A document is its ids and ``end_id``; null texts count as empty. Returns a row
    per piece: key, start (ids of the document before it), length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset
    (place in the sequence). Rows that repeat a key are packed as documents of their
    own. Other columns are not read; an empty table gives no pieces.
    """
    definition = load(tokenizer)

    def packed(batches):
        encode = encoder(definition, capacity=300_000)
        end = np.array([end_id], "<u4").tobytes()
        # Room for 2**33 sequences of each task.
        sequence = TaskContext.get().partitionId() << 33
        for b in batches:
            keys = b.column(0).to_pylist()
            ids = [coded + end for coded in encode.encode_all(b.column(1))]
            rows = [
                (keys[d], start, n, zlib.crc32(ids[d][4 * start : 4 * (start + n)]), len(ids[d]) // 4, sequence + s, at)
                for d, start, n, s, at in plan([len(x) // 4 for x in ids], size, linear)
            ]
            if rows:
                sequence = max(r[5] for r in rows) + 1
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PIECES.split(", ")])

    pieces = docs.select(F.col(key).alias("id"), text).mapInArrow(packed, PIECES)
    return pieces.withColumnRenamed("id", key)
