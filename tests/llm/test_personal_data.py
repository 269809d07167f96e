"""Personal data against plain patterns. All addresses and numbers are made up."""

import re

import pytest
from pyspark.sql import functions as F

from citypulse.llm.personal_data import find, train, write_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            if {
                "email": True, "ip": kind == "ip" and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


TEXTS = [
    None, "", "no data", "a@b.c", "a@b.cx_y@d.e-f@g.h", "@x.y a@b a@b..c", "\U0001f600é me.x@mail.example.com, 1.2.3.4.5.6.7.8",
    "256.1.1.1 0001.2.3.4 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112", "4111  1111 1111 1111", "411111111111111111111111",
    "+1 (449) 555-5046 +49 123 +1234567890123456", "+1.2.3.4 555 0000", "1" * 30_000 + ".1.1.1", "a" * 50_000 + "@", "x@y" + ".z" * 9000,
    " ".join(f"u{i}@h.org" for i in range(300)), "12٣@x.y 1٣.1.1.1",
]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_base_spans_equal_plain_patterns(spark, model):
    docs = spark.createDataFrame([(i, t, "b", "c") for i, t in enumerate(TEXTS)], "doc_id long, text string, base string, id string")
    got = {r[0]: r[1] for r in find(docs, model).select("doc_id", write_spans(F.col("base"))).collect()}
    assert got == {i: plain(t or "") for i, t in enumerate(TEXTS)}


def test_model_adds_what_patterns_miss(spark, model):
    personal = ["call (212) 555-0187 now", "my card 5500 0000 0000 0005 1 no, phone 020 7946 0958", "contact jane.doe (at) mail.org please"]
    other = ["order 4820017733", "on 2024-01-02 11:30", "version 1.2.3.4567", "meet me @ noon", "id=998877665544"]
    docs = spark.createDataFrame(list(enumerate(personal + other)), "doc_id long, text string")
    added = {r.doc_id: r.added for r in find(docs, model).collect()}
    assert all(added[i] for i in range(len(personal)))
    assert not any(added[i] for i in range(len(personal), len(added)))
    assert personal[0][added[0][0].start : added[0][0].end] == "(212) 555-0187"


def test_neighbouring_numbers_are_told_apart(spark, model):
    """Each text is a list of parts; numbers that no exact pattern finds, or finds only in part, are marked."""
    texts = [
        [("+1 (826) 555-4081", "phone"), " ", "190.137.223.204"],
        ["190.137.223.204 ", ("+1 (843) 555-7672", "phone"), " 170.106.47.218"],
        ["call ", ("(212) 555-0187", "phone"), " ", ("(212) 555-0143", "phone"), " now"],
        ["call ", ("(212) 555-0187", "phone"), " 10.20.30.40"],
        ["tel ", ("020 7946 0958", "phone"), " ", ("020 7946 0959", "phone")],
        ["my card ", ("5500 0000 0000 0005", "card"), " 1 no"],
        ["", ("4111 1111 1111 1111", "card"), " ", ("5500 0000 0000 0004", "card")],
    ]
    docs, want = [], {}
    for i, parts in enumerate(texts):
        text, want[i] = "", []
        for part in parts:
            value, kind = part if isinstance(part, tuple) else (part, None)
            if kind:
                want[i].append((kind, len(text), len(text) + len(value)))
            text += value
        docs.append((i, text))
    found = find(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()
    assert {r.doc_id: [tuple(s) for s in r.added] for r in found} == want


def test_no_documents(spark, model):
    assert find(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
