"""Repetitions inside a text: stretches of words that repeat with a fixed period.

A run is a longest stretch in which words a period apart are equal, at least two
periods long. Candidates come from the dictionary of basic factors: for every
power of two, equal stretches of that many words get one name. The occurrences of
a name that lie within twice its length of each other form arithmetic
progressions; their difference and the distances from a member to the end of its
progression and to the occurrence after it are the periods that can hold there.
Each proposal is extended over the words themselves, and a stretch found with
several periods keeps the smallest.

Names are refined from one length to the next only where a stretch recurs in the
same text, so ordinary prose costs a few sorts and a repetitive text
``n log n``. Many texts are worked on at once; they never share a name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = ("start", "length", "period")
AT_ONCE = 2_000_000  # bytes of text whose words are worked on together


def _progressions(places: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and proposed periods, from occurrences ordered by name and place.

    ``gaps`` holds the distance to the next occurrence of the same name, 0 if there is none.
    """
    index = np.arange(len(places))
    going_on = np.append(gaps[1:] == gaps[:-1], False) & (gaps > 0)
    turn = np.minimum.accumulate(np.where(going_on, len(places), index)[::-1])[::-1]
    end = turn + (gaps[turn] > 0)
    yield places, gaps
    yield places, places[end] - places
    yield places, np.where(gaps[end] > 0, places[end] + gaps[end] - places, 0)


def _proposals(words: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs, at least one inside every run; ordered by period, then place."""
    size, name = 1, np.where(words >= 0, words, -1)
    # Every period below twice the first length is looked for there.
    first = 1 << max((shortest // 2).bit_length() - 2, 0)
    at, key = np.flatnonzero(name >= 0), None
    key = name[at]
    found = []
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same = (key[1:] == key[:-1]) & (text[at[1:]] == text[at[:-1]])
        repeated = np.append(same, False) | np.append(False, same)
        if size >= first:
            gaps = np.append(np.where(same, at[1:] - at[:-1], 0), 0)
            for places, periods in _progressions(at[repeated], gaps[repeated]):
                fits = (periods >= (size if size > first else 1)) & (periods <= 2 * size)
                found.append(np.stack([periods[fits], places[fits]]))
        name = np.full(len(words), -1)
        name[at[repeated]] = np.cumsum(np.append(True, ~same))[repeated]
        left, right = name[:-size], name[size:]
        at = np.flatnonzero((left >= 0) & (right >= 0))
        key = left[at] * (len(words) + 1) + right[at]
        size *= 2
    periods, places = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    order = np.lexsort((places, periods))
    return places[order], periods[order]


def _agreement(words: np.ndarray, a: int, b: int) -> int:
    """How many words from place ``a`` on equal those from ``b`` on."""
    done, step = 0, 64
    while True:
        right = words[b + done : b + done + step]
        other = np.flatnonzero(words[a + done : a + done + len(right)] != right)
        if len(other):
            return done + int(other[0])
        done += len(right)
        if len(right) < step:
            return done
        step *= 4


def runs(words: np.ndarray, text: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``shortest`` words, by start, then period.

    ``words`` holds a number from 0 for each word; between two texts stands a negative
    number that occurs once. ``text`` numbers the text of each place.
    """
    backwards, n = words[::-1], len(words)
    found: dict[tuple[int, int], int] = {}
    last, until = 0, 0
    for place, period in zip(*(x.tolist() for x in _proposals(words, text, shortest)), strict=True):
        if period == last and place < until:
            continue
        until, last = place + _agreement(words, place, place + period), period
        start = place - _agreement(backwards, n - place - period, n - place) if place else 0
        length = until - start + period
        if length >= max(shortest, 2 * period):
            # Proposals come by ascending period.
            found.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def _search(texts: list[str | None], shortest: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and the text without their repetitions."""
    split = [(t or "").encode("utf-8", "replace").split() for t in texts]
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    lengths = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(lengths)
    words = np.full(ends[-1], -1)
    for i, (held, end) in enumerate(zip(split, ends.tolist(), strict=True)):
        words[end - 1 - len(held) : end - 1] = np.fromiter(map(number.__getitem__, held), np.int64, len(held))
        words[end - 1] = -1 - i
    found = runs(words, np.repeat(np.arange(len(split)), lengths), shortest)
    owner = np.searchsorted(ends, [start for start, _, _ in found], side="right").tolist()
    by_text: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for i, (start, length, period) in zip(owner, found, strict=True):
        by_text[i].append((start - int(ends[i] - lengths[i]), length, period))
    for i, held in enumerate(split):
        if i in by_text:
            kept = np.ones(len(held), bool)
            for start, length, period in by_text[i]:
                kept[start + period : start + length] = False
            held = [held[j] for j in np.flatnonzero(kept).tolist()]
        yield by_text.get(i, []), b" ".join(held)


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 12) -> DataFrame:
    """The runs of every text and the text with each run cut down to its first period.

    Words are separated by ASCII white space and compared exactly. Returns a row per row
    of ``docs``: key, runs (array of start, length and period in words, ordered by start and
    period) and collapsed (the words that no run repeats, joined by single spaces). A null text
    counts as empty, and an empty text has no runs. Other columns are not read, and rows that
    repeat a key have rows of their own. A text needs about 100 bytes of memory a word.
    """

    def search(batches):
        for batch in batches:
            read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(read // AT_ONCE)) + 1).tolist(), len(read)]
            for part in (batch.slice(a, b - a) for a, b in pairwise(cuts) if b > a):
                found, collapsed = zip(*_search(part.column(1).to_pylist(), shortest), strict=True)
                listed = [[dict(zip(RUN, run, strict=True)) for run in each] for each in found]
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN]))
                columns = [part.column(0), pa.array(listed, kind), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    run = f"struct<{', '.join(f'{name}: long' for name in RUN)}>"
    return rows.mapInArrow(search, f"id {kind}, runs array<{run}>, collapsed string").withColumnRenamed("id", key)
