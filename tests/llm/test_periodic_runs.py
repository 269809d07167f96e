"""Runs of words against a plain search by every period. All texts are made up."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from citypulse.llm.periodic_runs import find_runs, runs


def plain_runs(words, shortest):
    """Every longest stretch whose words a period apart are equal; the smallest period names it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i - start + period >= max(shortest, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


periodic = st.builds(
    lambda block, n, other: [*(block[i % len(block)] for i in range(n)), *other],
    st.lists(st.integers(0, 2), min_size=1, max_size=14), st.integers(0, 60), st.lists(st.integers(0, 2), max_size=20),
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(periodic, min_size=1, max_size=3), st.sampled_from([2, 3, 5, 8, 12]))
def test_equal_to_a_plain_search(texts, shortest):
    words = np.array([w for i, t in enumerate(texts) for w in (*t, -1 - i)])
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    want = [(start + s, n, p) for start, t in zip(starts, texts) for s, n, p in plain_runs(t, shortest)]
    assert runs(words, owner, shortest) == want


def test_odd_texts(spark):
    long = "a b c " * 30_000 + "end"
    texts = [None, "", " \t\n", "x", "a\x1fb " * 12, "ein é " * 6 + "Schluß", long, "ein é " * 6 + "Schluß"]
    docs = spark.createDataFrame([(i % 7, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs.coalesce(1)).collect()]
    repeated = [(0, 12, 2)]
    assert got == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "x"), (4, [(0, 12, 1)], "a\x1fb"), (5, repeated, "ein é Schluß"),
        (6, [(0, 90_000, 3)], "a b c end"), (0, repeated, "ein é Schluß"),
    ]
    assert find_runs(docs.limit(0)).count() == 0
