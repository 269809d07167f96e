"""Exact and near copies against brute force. All texts here are made up."""

import hashlib
from itertools import combinations

import xxhash

from citypulse.llm.exact_dedup import drop_copies, mark_copies
from citypulse.llm.simhash import drop_near_copies, fingerprint, group_near_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, keep_id string, component_id string, value string, size string"


def rows(texts):
    """Documents with columns whose names the operators also use."""
    return [(i * 3, t, "x", None, "v", "s") for i, t in enumerate(texts)]


TEXTS = (
    [None, "", "Été", "été", "ABC def", "abc DEF", " abc def", "one", "x " * 60_000]
    + ["The same words again and again"] * 40
    + [f"document number {i} stands alone" for i in range(60)]
    + ["\x00 odd\x1f   text", "\U0001f600 smile"]
)


def test_exact_copies_equal_brute_force(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    groups = {}
    for r in rows(TEXTS):
        groups.setdefault((r[1] or "").translate(LOWER), []).append(r[0])
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    }
    # The second run treats only texts with over a fifth of the rows as frequent.
    for support in (0.001, 0.2):
        got = [tuple(r) for r in mark_copies(docs, support=support).collect()]
        assert len(got) == len(TEXTS) and set(got) == want
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mark_copies(none).count() == 0
    assert group_near_copies(none).count() == 0
    assert drop_copies(none).count() == drop_near_copies(none).count() == 0


def plain_fingerprint(text, n=3):
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(spark):
    base = " ".join(f"word{i * i % 97}" for i in range(300))
    texts = TEXTS + [f"{base} tail{i}" for i in range(40)] + [base.replace("word9 ", f"w{i} ") for i in range(20)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows(texts)}
    parent = {i: i for i in prints}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            x, y = sorted((top(a), top(b)))
            parent[y] = x
    want = {(i, f"{p:016x}", top(i)) for i, p in prints.items()}
    assert len({w[2] for w in want}) < len(texts) - 60
    # Shards of two fingerprints make the trees meet in pairs.
    for shard in (1024, 2):
        got = [tuple(r) for r in group_near_copies(docs, shard=shard).collect()]
        assert len(got) == len(texts) and set(got) == want
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {w[2] for w in want}


def test_fingerprint_of_few_words():
    assert fingerprint(None) == fingerprint(" \n\t") == 0
    assert fingerprint("Two  words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_repeated_rows_share_a_verdict(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "A b c d")], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in mark_copies(docs).collect()) == [(1, 2, 3, False)] * 2 + [(2, 2, 3, True)]
    assert {r.component_id for r in group_near_copies(docs).collect()} == {1}


def test_repeated_and_missing_keys_lose_no_text(spark):
    docs = spark.createDataFrame(
        [(1, "same text here", "a"), (1, "same text here", "a"), (1, "another one altogether", "a"), (2, "Same text here", "a"),
         (2, "Same text here", "b"), (None, "same TEXT here", "a"), (None, "no key", "a"), (None, "no key", "a")],
        "doc_id long, text string, k string",
    )
    marked = mark_copies(docs)
    assert marked.count() == 8 and marked.where("kept is null").count() == 0
    want = [(1, "another one altogether", "a"), (2, "Same text here", "a"), (None, "no key", "a")]
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == sorted(want, key=str)
    assert group_near_copies(docs).count() == 8
    assert {r.text for r in drop_near_copies(docs).collect()} == {"same text here", "another one altogether", "same TEXT here", "no key"}
