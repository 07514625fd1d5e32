"""Repaired conversations, compared with a search through all edits."""

import hashlib
import heapq
import random
import re

from flowscope.llm import conversation_repair

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(turns):
    """Cheapest edits, first in ASCII, by a search over turns and the last role."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(queue, (cost + 5, audit + "I", i, AFTER[last]))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last))
            if turns[i] != "x":
                extra = 5 * turns[i].isupper()
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", i + 1, AFTER[last]))
                if turns[i].lower() == AFTER[last] or turns[i].lower() == "s" and last == "" and not re.search("[KRI]", audit):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, turns[i].lower()))


def test_cheapest_edits():
    rng = random.Random(2)
    for _ in range(1500):
        turns = "".join(rng.choice("suauauauaUAxzZS") for _ in range(rng.randint(0, 9)))
        assert conversation_repair.cheapest_edits(turns) == search(turns), turns


def test_long_conversations_in_blocks():
    rng = random.Random(3)
    for length in (17, 40, 90):
        turns = "".join(rng.choice("uaUAx") if rng.random() < 0.3 else "ua"[i % 2] for i in range(length))
        assert conversation_repair.cheapest_edits(turns) == search(turns)


# Made-up turns with every fault: blank, repeated, broken off, wrong roles, repeated and missing numbers.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "How are you?"), (1, 2, "assistant", "Fine."), (1, 5, "assistant", "Thanks!  \n"),
    (2, 0, "user", "Hello."), (2, 1, "user", "Hello."), (2, 2, "assistant", "Hello"), (2, None, "user", " \t"), (2, 3, "user", "What now?"),
    (3, 0, None, None), (3, 0, None, None), (4, 3, "assistant", "Only this."), (4, 3, "assistant", "Only this."), (None, 0, "user", "No id."), (None, 1, "guest", "Nor I."),
]


def test_plans_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, cost int").repartition(4)
    plans = conversation_repair.plan_repairs(turns)
    found = {r.conv_id: tuple(r[1:]) for r in plans.collect()}
    assert found == {1: (2, 0, 0, 0, 1, 2, "KKDK"), 2: (0, 1, 1, 1, 2, 7, "DKDDR"), 3: (0, 2, 0, 0, 1, 4, "DD"),
                     4: (0, 0, 1, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 1, 1, "KR")}
    repaired = conversation_repair.apply_repairs(turns, plans)
    rows = sorted(((r.conv_id, r.place, r.role, r.text) for r in repaired.collect()), key=str)
    assert rows == [(1, 0, "system", "Be brief."), (1, 1, "user", "How are you?"), (1, 2, "assistant", "Thanks!  \n"),
                    (2, 0, "user", "Hello."), (2, 1, "assistant", "What now?"),
                    (None, 0, "user", "No id."), (None, 1, "assistant", "Nor I.")]
    signed = {r.conv_id: r.sha256 for r in conversation_repair.digests(repaired).collect()}
    assert signed[None] == hashlib.sha256(b"user:No id.\nassistant:Nor I.").hexdigest()


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = conversation_repair.plan_repairs(turns)
    assert plans.count() == 0 and conversation_repair.apply_repairs(turns, plans).count() == 0
