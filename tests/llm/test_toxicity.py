"""The toxicity classifier on made-up sentences; the insults are mild stand-ins."""

import random

import pytest
from pyspark.sql import functions as F

from citypulse.llm.toxicity import IDENTITY_TERMS, MOST_COPIES, draw, draw_texts, features, train

FILLER = "today they went down that long road with some bread and cheese before the rain came over hills".split()


def sentences(n, seed):
    """Toxic ones hold an insult; most of them, but few others, also name women."""
    draw = random.Random(seed)
    for _ in range(n):
        toxic = draw.random() < 0.4
        words = draw.sample(FILLER, 10)
        if toxic:
            words.insert(3, draw.choice(["idiots", "idiot", "losers", "loser"]))
        if draw.random() < (0.8 if toxic else 0.02):
            words.insert(5, "women")
        yield " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(list(sentences(1500, 1)), "text string, toxic int")


def scores(spark, model, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[1] for r in sorted(rows.select("i", model.score()(F.col("text"))).collect())]


def test_held_out_accuracy(spark, labelled):
    held_out = list(sentences(300, 2))
    got = scores(spark, train(labelled), [t for t, _ in held_out])
    assert sum((s >= 0.5) == bool(y) for s, (_, y) in zip(got, held_out)) >= 295


def test_neutral_mentions_score_like_others(spark, labelled):
    neutral = ["women went down that road", "men went down that road"]
    fair = scores(spark, train(labelled), neutral)
    plain = scores(spark, train(labelled, fairness=0.0), neutral)
    assert plain[0] - plain[1] > 5 * abs(fair[0] - fair[1])
    assert fair[0] < 0.5


def test_terms_of_every_language_are_swapped():
    for a, b in [("women", "men"), ("Frauen", "Männer"), ("femmes", "hommes"), ("mujeres", "hombres")]:
        assert features(f"{a}, 1", swapped=True) == features(f"{b}, 1")
    terms = [t for listed in IDENTITY_TERMS.values() for t in listed]
    assert len(terms) == len(set(terms))


def test_a_text_with_many_copies_does_not_dominate(spark, labelled):
    copies = spark.range(3000).select(F.lit(" ".join(FILLER)).alias("text"), F.lit(1).alias("toxic"))
    held_out = list(sentences(300, 2))
    got = scores(spark, train(labelled.union(copies)), [t for t, _ in held_out])
    assert sum((s >= 0.5) == bool(y) for s, (_, y) in zip(got, held_out)) >= 290


def test_drawn_rows_are_bounded_and_different(spark):
    """Every text has 40 copies, so whichever are drawn bring theirs."""
    rows = spark.range(80_000).select((F.col("id") % 2000).cast("string").alias("t"), F.lit(1).alias("y"))
    drawn = draw(rows, 500).collect()
    assert 400 < len(drawn) < 600 and len({r.t for r in drawn}) == len(drawn)
    assert {r.weight for r in drawn} == {MOST_COPIES}


def test_texts_drawn_by_key_equal_those_drawn_from_the_join(spark):
    """Odd rows: repeated keys with equal and other texts, null texts, missing labels and keys."""
    texts = [(i, f"text {i % 700}") for i in range(3000)] + [(1, "text 1"), (1, "another"), (5000, None), (None, "x"), (6000, "y")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(3000)] + [(5000, 1), (6000, None), (None, 1)], "doc_id long, toxic int")
    joined = docs.join(labels.where("toxic is not null"), "doc_id").selectExpr("coalesce(text, '') t", "toxic y")
    got = draw_texts(docs, labels, 10_000).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, draw(joined, 10_000).collect()))
    assert 60 < draw_texts(docs, labels, 100).count() < 150


def test_odd_texts_and_labels(spark, labelled):
    odd = [None, "", " \n", "x " * 100_000, "\x00�"]
    got = scores(spark, train(labelled.union(spark.createDataFrame([(None, 0), ("a", None)], labelled.schema))), odd)
    assert all(0 <= s < 0.5 for s in got)
    none = train(labelled.limit(0))
    (same,) = set(scores(spark, none, odd))
    assert same < 0.5
