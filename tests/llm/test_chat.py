"""Roles recovered from transcripts. All chat turns are made up for the test."""

import random

import pytest

from citypulse.llm.chat import fit_roles, format_chats

MARKS = [{"user": "User: ", "assistant": "Assistant: "}, {"user": "### Human: ", "assistant": "### AI: "}, {"user": "Q: ", "assistant": "A: "}]


def chats(n, seed):
    draw = random.Random(seed)
    for _ in range(n):
        marks, turns = draw.choice(MARKS), []
        for i in range(draw.randint(1, 6)):
            role = ("user", "assistant")[i % 2]
            text = f"why does item {draw.randint(0, 99)} fail?" if i % 2 == 0 else "it fails for this reason, which is long to tell.\nsecond line of the answer."
            turns.append((role, ("" if draw.random() < 0.15 else marks[role]) + text, text))
        yield turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [([(r, m) for r, m, _ in turns],) for turns in chats(300, 1)] + [(None,), ([("narrator", "x"), (None, None)],)]
    return fit_roles(spark.createDataFrame(rows, "turns array<struct<role:string,text:string>>"))


def test_roles_come_back(spark, model):
    known = list(chats(200, 2))
    raw = spark.createDataFrame([(i, "\n".join(m for _, m, _ in turns)) for i, turns in enumerate(known)], "id long, text string")
    got = {r.id: [tuple(t) for t in r.turns] for r in format_chats(raw, model).collect()}
    right = sum(got[i] == [(r, t) for r, _, t in turns] for i, turns in enumerate(known))
    assert right >= 190


def test_odd_transcripts(spark, model):
    odd = [(None, "x"), ("", "x"), (" \n\n", "x"), ("User: hi?\nAssistant: hello\n" * 1000, "x"), ("User: {role}\nA: ok", "x")]
    got = format_chats(spark.createDataFrame([(str(i), *o) for i, o in enumerate(odd)], "id string, text string, turns string"), model)
    rows = sorted(got.collect())
    assert [len(r.turns) for r in rows] == [0, 0, 0, 2000, 2]
    assert rows[0].chat == "" and rows[4].chat == "<|user|>\n{role}\n<|end|>\n<|assistant|>\nok\n<|end|>\n"
    assert format_chats(got.select("id", "chat").limit(0), model, text="chat").count() == 0
