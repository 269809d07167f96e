"""Chat repair against an exhaustive search. All turns are made up."""

import heapq
import random
import re

from citypulse.llm.turn_repair import CUT_OFF, DELETE, INSERT, MUST_GO, RENAME, cheapest, repair_chats


def exhaustive(kinds):
    """The cheapest edits, then the first in ASCII order, by trying all repairs in order of cost."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(waiting)
        if i == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        steps = [(INSERT, "I", i, r) for r in "ua"]
        if i < len(kinds):
            steps.append((DELETE, "D", i + 1, ""))
            if kinds[i] < MUST_GO:
                extra = CUT_OFF if kinds[i] >= 4 else 0
                steps += [(extra, "K", i + 1, "?sua"[kinds[i] % 4]), *((extra + RENAME, "R", i + 1, r) for r in "ua")]
        for more, edit, at, role in steps:
            heapq.heappush(waiting, (cost + more, edits + edit, at, roles + role))


def test_equal_to_an_exhaustive_search():
    draw = random.Random(5)
    for _ in range(4000):
        kinds = [draw.choice([0, 1, 2, 2, 3, 3, 5, 6, 7, 8]) for _ in range(draw.randint(0, 9))]
        assert cheapest(kinds) == exhaustive(kinds), kinds


def test_chats_with_every_fault(spark):
    chats = [
        (1, [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")]),
        (2, [(None, "user", "Hi!"), (1, "user", "Hi!"), (4, "user", " \n"), (4, None, None), (6, "assistant", "Well")]),
        (3, [(0, "assistant", "Yes."), (1, "assistant", "No.")]),
        (3, []),
        (4, None),
        (5, [(i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(20_001)]),
    ]
    kind = "conv_id int, turns array<struct<turn: long, role: string, text: string>>"
    got = repair_chats(spark.createDataFrame(chats, kind).coalesce(1)).collect()
    rows = [(r.conv_id, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit[:9]) for r in got]
    assert rows == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 3, 2, 1, 1, 4, 10, "DDDDD"), (3, 0, 0, 0, 0, 1, 1, "RK"),
        (3, 0, 0, 0, 0, 0, 0, ""), (4, 0, 0, 0, 0, 0, 0, ""), (5, 0, 0, 0, 0, 0, 2, "K" * 9),
    ]
    assert [t.asDict() for t in got[2].repaired] == [{"role": "user", "text": "Yes."}, {"role": "assistant", "text": "No."}]
    assert len(got[5].repaired) == 20_000 and got[5].audit.count("K") == 20_000
    assert repair_chats(spark.createDataFrame([], kind)).count() == 0
