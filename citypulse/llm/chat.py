"""Chat transcripts to training turns: roles recovered by a hidden Markov model.

Transcripts mark speakers in many ways ("User:", "### Assistant:", "Q:"), and leave
marks out. Each line shows features: its speaker mark, if any, and its shape. The
hidden states are the roles, each at the first line of a turn or inside one. Counts
over transcripts with known roles give the probabilities; the Viterbi path through a
new transcript gives its turns, which are then written in one canonical form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
STATES = [(role, first) for role in ROLES for first in (True, False)]
# Words that name a speaker before a colon.
SPEAKERS = {
    "system", "instructions", "context", "user", "human", "customer", "client", "question", "q", "me", "you",
    "assistant", "ai", "bot", "model", "agent", "support", "answer", "a", "gpt",
}
MARK = re.compile(r"[\s#*\[<|]*([A-Za-z]{1,12})[\]>|*\s]*:[*\s]*")
CANONICAL = "<|{role}|>\n{text}\n<|end|>\n"


def mark(line: str) -> tuple[str, int]:
    """The speaker named at the start of a line, in lower case, and where the mark ends."""
    m = MARK.match(line)
    return (m[1].lower(), m.end()) if m and m[1].lower() in SPEAKERS else ("", 0)


def line_features(line: str, after_blank: bool) -> tuple[str, ...]:
    """What the model sees of a line; the order of the features is fixed."""
    text = line.strip()
    length = min(len(text) // 40, 8)
    shape = "blank" if not text else "list" if re.match(r"(?:[-*•]|\d+[.)])\s", text) else "code" if text[:3] == "```" else "prose"
    return f"mark {mark(line)[0]}", f"length {length}", f"ends {'?' if text[-1:] == '?' else ''}", f"shape {shape}", f"blank before {after_blank}"


def observe(lines: list[str]) -> list[tuple[str, ...]]:
    return [line_features(x, i > 0 and not lines[i - 1].strip()) for i, x in enumerate(lines)]


@dataclass
class RoleModel:
    """Log probabilities: of first states, of state changes, and of each feature in each state."""

    start: np.ndarray
    change: np.ndarray
    features: dict[str, np.ndarray]
    unseen: np.ndarray

    def path(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The likeliest state of every line."""
        if not lines:
            return []
        seen = [sum(self.features.get(f, self.unseen) for f in fs) for fs in observe(lines)]
        score, back = self.start + seen[0], []
        for emitted in seen[1:]:
            via = score[:, None] + self.change
            back.append(via.argmax(axis=0))
            score = via.max(axis=0) + emitted
        at = [int(score.argmax())]
        for came_from in reversed(back):
            at.append(int(came_from[at[-1]]))
        return [STATES[i] for i in reversed(at)]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of each turn, without speaker marks; turns of white space alone are left out."""
        lines, turns = text.splitlines(), []
        for line, (role, first) in zip(lines, self.path(lines), strict=True):
            if first or not turns or turns[-1][0] != role:
                turns.append((role, [line[mark(line)[1] :]]))
            else:
                turns[-1][1].append(line)
        joined = ((role, "\n".join(part).strip()) for role, part in turns)
        return [(role, t) for role, t in joined if t]


def fit_roles(labelled: DataFrame) -> RoleModel:
    """Learn from transcripts whose ``turns`` (array of role and text, marks included) are known.

    Only counts leave the tasks: one number per pair of states and per feature and state.
    Turns of other roles, or without role or text, are passed over.
    """

    def count(batches):
        for b in batches:
            totals: dict[tuple[str, int, str], int] = {}
            for turns in b.column(0).to_pylist():
                lines, states = [], []
                for turn in turns or []:
                    if turn and turn["role"] in ROLES and turn["text"]:
                        part = turn["text"].splitlines()
                        lines += part
                        states += [STATES.index((turn["role"], i == 0)) for i in range(len(part))]
                names = [("start", states[0], "")] if states else []
                names += [("change", a, str(b)) for a, b in zip(states, states[1:], strict=False)]
                names += [("feature", s, f) for s, fs in zip(states, observe(lines), strict=True) for f in fs]
                for name in names:
                    totals[name] = totals.get(name, 0) + 1
            what, state, value = zip(*totals, strict=True) if totals else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(what, pa.string()), pa.array(state, pa.int32()), pa.array(value, pa.string()), pa.array(totals.values(), pa.int64())],
                ["what", "state", "value", "n"],
            )

    counts = (
        labelled.select("turns").mapInArrow(count, "what string, state int, value string, n long")
        .groupBy("what", "state", "value").agg(F.sum("n").alias("n")).collect()
    )
    size = len(STATES)
    start, change = np.full(size, 0.1), np.full((size, size), 0.1)
    features: dict[str, np.ndarray] = {}
    for what, state, value, n in counts:
        if what == "start":
            start[state] += n
        elif what == "change":
            change[state, int(value)] += n
        else:
            features.setdefault(value, np.full(size, 0.1))[state] += n
    lines = np.full(size, 1.0)
    for state in range(size):
        lines[state] += sum(v[state] for f, v in features.items() if f.startswith("shape "))
    return RoleModel(
        np.log(start / start.sum()), np.log(change / change.sum(axis=1, keepdims=True)),
        {f: np.log(v / lines) for f, v in features.items()}, np.log(0.1 / lines),
    )


def format_chats(transcripts: DataFrame, model: RoleModel, key: str = "id", text: str = "text", template: str = CANONICAL) -> DataFrame:
    """Turns and canonical text per transcript: key, turns (array of role and text), chat.

    Null, empty and blank transcripts have no turns and an empty chat. A role's name or the
    template's own marks inside a turn stay as they are. Other columns are not read.
    """

    def parse(batches):
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for b in batches:
            parsed = [model.turns(t or "") for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0),
                    pa.array([[{"role": r, "text": t} for r, t in turns] for turns in parsed], pa.list_(turn)),
                    pa.array(["".join(template.format(role=r, text=t) for r, t in turns) for turns in parsed], pa.string()),
                ],
                [key, "turns", "chat"],
            )

    kind = transcripts.select(key).schema[0].dataType.simpleString()
    return transcripts.select(key, text).mapInArrow(parse, f"`{key}` {kind}, turns array<struct<role:string,text:string>>, chat string")
