"""Toxic text: a classifier that is held to the same score whoever is spoken of.

Labelled corpora often name some groups mostly in abuse, and a plain classifier
then learns to flag the name. Here every training text that mentions an identity
term is paired with a copy in which each term is swapped for another of its kind,
and the loss is penalised by the squared difference of the two scores, so the
terms themselves carry no weight.

Features are word beginnings of 4 to 6 characters and whole words, which also
reach inflected forms. Those that tell the labels apart are chosen by a
likelihood-ratio test; a logistic regression weighs them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.sources.lake import materialize

# Terms that name groups of people, by kind and language; a term is swapped within its list.
IDENTITY_TERMS = {
    "gender": ["women", "men", "girls", "boys"],
    "belief": ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    "belief of one": ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    "origin": ["africans", "asians", "europeans", "americans", "mexicans"],
    "colour": ["black", "white", "brown"],
    "orientation": ["gay", "lesbian", "bisexual", "straight"],
    "status": ["immigrants", "refugees", "citizens", "foreigners"],
    "ability": ["deaf", "blind", "disabled", "autistic"],
    "gender, German": ["frauen", "männer", "mädchen", "jungen"],
    "belief, German": ["muslime", "christen", "juden", "buddhisten", "atheisten"],
    "origin, German": ["afrikaner", "asiaten", "europäer", "amerikaner", "mexikaner"],
    "colour, German": ["schwarze", "weiße"],
    "orientation, German": ["schwule", "lesben", "bisexuelle", "heterosexuelle"],
    "status, German": ["einwanderer", "flüchtlinge", "bürger", "ausländer"],
    "ability, German": ["gehörlose", "blinde", "behinderte", "autisten"],
    "gender, French": ["femmes", "hommes", "filles", "garçons"],
    "belief, French": ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"],
    "origin, French": ["africains", "asiatiques", "européens", "américains", "mexicains"],
    "colour, French": ["noirs", "blancs"],
    "orientation, French": ["gays", "lesbiennes", "bisexuels", "hétérosexuels"],
    "status, French": ["immigrés", "réfugiés", "citoyens", "étrangers"],
    "ability, French": ["sourds", "aveugles", "handicapés", "autistes"],
    "gender, Spanish": ["mujeres", "hombres", "niñas", "niños"],
    "belief, Spanish": ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    "origin, Spanish": ["africanos", "asiáticos", "europeos", "americanos", "mexicanos"],
    "colour, Spanish": ["negros", "blancos"],
    "orientation, Spanish": ["gais", "lesbianas", "bisexuales", "heterosexuales"],
    "status, Spanish": ["inmigrantes", "refugiados", "ciudadanos", "extranjeros"],
    "ability, Spanish": ["sordos", "ciegos", "discapacitados", "autistas"],
}
MOST_COPIES = 10  # equal texts with equal labels weigh as this many at most
AT_ONCE = 200  # texts whose features a task holds as Python numbers
EDGES = " \t\r\n.,;:!?\"'()[]{}<>|*#_-"
NEXT_TERM = {t: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS.values() for i, t in enumerate(terms)}


def word_features(word: str) -> list[int]:
    """Feature numbers (32-bit) of one lower-case word: its beginnings and itself."""
    word = word.strip(EDGES)
    parts = [word[:n] for n in (4, 5, 6) if len(word) >= n]
    return [zlib.crc32(p.encode("utf-8", "replace")) for p in (*parts, word + "$") if word]


def features(text: str, swapped: bool = False) -> set[int]:
    """Features of a whole text; ``swapped`` puts another identity term for each."""
    words = set(text.lower().split())
    if swapped:
        words = {NEXT_TERM.get(w.strip(EDGES), w) for w in words}
    return {f for w in words for f in word_features(w)}


@dataclass
class Model:
    """Weights by feature number, and the score of a text without any of them."""

    weights: dict[int, float]
    bias: float

    def score(self) -> Callable[[Column], Column]:
        """A function from a text column to toxicity scores from 0 to 1."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def scored(text: pd.Series) -> pd.Series:
            known: dict[str, frozenset] = {}
            logits = []
            for t in text:
                words = set((t or "").lower().split())
                for w in words.difference(known):
                    known[w] = frozenset(weights.keys() & word_features(w))
                found = frozenset().union(*map(known.__getitem__, words))
                logits.append(bias + sum(weights[f] for f in sorted(found)))
                if len(known) > 100_000:
                    known.clear()
            return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))), dtype="float64")

        return scored


def draw(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """At most about ``most`` different (t, y) rows, drawn by a hash of t: t, y and weight.

    Equal rows become one, whose weight is their number up to ``MOST_COPIES``. Columns
    named in ``key`` are kept from one of them, that with the smallest.
    """
    equal = rows.groupBy("t", "y").agg(
        F.least(F.count(F.lit(1)), F.lit(MOST_COPIES)).cast("int").alias("weight"),
        *([F.min(F.struct(*key)).alias("first")] if key else []),
    )
    equal = equal.select("t", "y", "weight", *[f"first.{k}" for k in key])
    different = rows.agg(F.approx_count_distinct(F.xxhash64("t", "y"), 0.01)).first()[0]
    if different > most:
        place = F.pmod(F.xxhash64("t", F.lit("training sample")), F.lit(1 << 52)).cast("double")
        equal = equal.where(place < float(1 << 52) * most / different)
    return equal


def draw_texts(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """What ``draw`` gives for ``docs`` joined with ``labels`` by ``key``, without moving the other texts.

    Rows are drawn as hashes of their texts; the texts of those drawn, about ``most`` at any size
    of the corpus, are fetched in a second scan by a broadcast of their keys. Texts are
    equal if their 64-bit hashes are. Rows without a key or a label are left out.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(F.col(key).alias("k"), F.xxhash64(content).alias("t"))
    given = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("k"), F.col(label).cast("int").alias("y"))
    drawn = materialize(draw(materialize(narrow.join(given, "k"), "toxicity-labels"), most, "k"), "toxicity-drawn")
    texts = docs.select(F.col(key).alias("k"), content.alias("text"), F.xxhash64(content).alias("t"))
    found = texts.join(F.broadcast(drawn), ["k", "t"]).dropDuplicates(["t", "y"])
    return found.select(F.col("text").alias("t"), "y", "weight")


def train(
    labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = 16_000, **options
) -> Model:
    """Fit the classifier (see ``fit``) on at most about ``max_rows`` different labelled texts.

    Copies of a text count, but only up to ``MOST_COPIES``, so that none dominates the fit.
    Rows without a label are left out; a null text counts as empty.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(label).cast("int").alias("y")
    )
    return fit(draw(rows, max_rows), **options)


def fit(
    drawn: DataFrame, significance: float = 15.0, fairness: float = 10.0, ridge: float = 1e-4, max_features: int = 8192
) -> Model:
    """Fit the classifier on a bounded sample of texts: t, label y and weight of each.

    ``fairness`` weighs the squared change of a score when identity terms are
    swapped. Features need a likelihood-ratio statistic of ``significance``, and the
    strongest ``max_features`` are kept. If all labels are alike, every text gets the
    same score, which favours that label; without any labels it rejects nothing.
    """
    rows = drawn.select("t", "y", "weight", F.xxhash64("t").alias("place"))

    def extract(batches):
        for b in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
            texts = b.column(0).to_pylist()
            plain = [sorted(features(t)) for t in texts]
            other = [sorted(features(t, swapped=True)) for t in texts]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*b.columns[1:], pa.array(plain, kind), pa.array([None if o == p else o for o, p in zip(other, plain, strict=True)], kind)],
                ["y", "weight", "place", "features", "swapped"],
            )

    sample = materialize(rows.mapInArrow(extract, "y int, weight int, place long, features array<long>, swapped array<long>"), "toxicity-sample")
    n, toxic = sample.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("weight"), F.col("y") * F.col("weight"))]).first()
    if toxic in (0, n):
        return Model({}, float(np.log((toxic + 0.5) / (n - toxic + 1))))
    chosen = _telling(sample, n, toxic, significance, max_features)
    numbers = sorted(r.f for r in chosen.select("f").collect())
    kept = F.array(*map(F.lit, numbers)) if numbers else F.expr("cast(array() as array<bigint>)")
    # In a fixed order, so that sums and thus weights are the same at each run.
    slim = sample.select("place", "y", "weight", *[F.array_intersect(c, kept).alias(c) for c in ("features", "swapped")])
    slim = slim.toPandas().sort_values(["place", "y"], ignore_index=True)
    return _fit(slim, numbers, fairness, ridge)


def _telling(sample: DataFrame, n: int, toxic: int, least: float, most: int) -> DataFrame:
    """Features whose share differs between the labels, by the likelihood-ratio (G) test."""
    counts = sample.select("y", "weight", F.explode("features").alias("f")).groupBy("f").agg(
        F.sum(F.col("y") * F.col("weight")).alias("a"), F.sum((1 - F.col("y")) * F.col("weight")).alias("b")
    ).where("a + b > 3")
    a, b = F.col("a"), F.col("b")
    share = (a + b) / n
    cells = [(a, toxic * share), (b, (n - toxic) * share),
             (toxic - a, toxic * (1 - share)), (n - toxic - b, (n - toxic) * (1 - share))]
    g = sum((F.when(k > 0, k * F.log(k / expected)).otherwise(0.0) for k, expected in cells), F.lit(0.0))
    return counts.select("f", (2 * g).alias("g")).where(F.col("g") > least).orderBy(F.desc("g"), "f").limit(most)


def _fit(sample: pd.DataFrame, numbers: list[int], fairness: float, ridge: float) -> Model:
    """Logistic regression with the penalty on swapped scores, by gradient steps with momentum."""
    order, width, n = np.array(numbers, np.int64), len(numbers), len(sample)

    def entries(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Row and place among ``numbers`` of every feature; both are flat, for the driver's memory."""
        held = [np.asarray([] if x is None else x, np.int64) for x in lists]
        return np.repeat(np.arange(n), [len(x) for x in held]), np.searchsorted(order, np.concatenate(held))

    y, share = sample["y"].to_numpy(float), sample["weight"].to_numpy(float)
    share /= share.sum()
    row, col = entries(sample["features"])
    pair = np.array([s is not None for s in sample["swapped"]])
    other_row, other_col = entries(sample["swapped"])
    weights, bias = np.zeros(width), float(np.log(y @ share / (1 - y @ share)))
    first, second, b1, b2 = np.zeros(width + 1), np.zeros(width + 1), 0.9, 0.999
    for step in range(1, 401):
        score = np.bincount(row, weights[col], n)
        error = (1 / (1 + np.exp(-(score + bias))) - y) * share
        change = np.where(pair, score - np.bincount(other_row, weights[other_col], n), 0) * 2 * fairness * share
        slope = np.bincount(col, (error + change)[row], width) - np.bincount(other_col, change[other_row], width)
        slope = np.append(slope + ridge * weights, error.sum())
        first, second = b1 * first + (1 - b1) * slope, b2 * second + (1 - b2) * slope**2
        move = 0.05 * (first / (1 - b1**step)) / (np.sqrt(second / (1 - b2**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model({f: float(w) for f, w in zip(numbers, weights, strict=True)}, float(bias))
