"""Repair of conversations: the cheapest edits that make roles alternate from user to assistant.

A repaired conversation is empty, or has an optional system turn followed by one or more pairs of
user and assistant. Each turn is kept (K, free), given the other role (R, 1) or deleted (D, 2), and
an empty turn may be inserted anywhere (I, 5). Blank and repeated turns have to go; keeping a turn
that breaks off costs 5. Among the cheapest edits those whose letters come first in ASCII count.

The turns are aligned with the string of roles that the grammar allows, once for each length that
can still beat the best cost so far. That cost also bounds how far an alignment may stray from the
diagonal. Long conversations are aligned in blocks, for each state that a block can begin and end
in, and the blocks' edits are joined, so memory is one letter a turn.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: Turns that are aligned at once.
BLOCK = 16

_WHITE = " \t\n\v\f\r"
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role after each one; "" is the beginning


def _coded(turns: DataFrame, id_col: str) -> DataFrame:
    """(id, turn, digest, role, fault): faults are blank, truncated (no ``.``, ``!`` or ``?`` at the end) or null."""
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE))
    shape = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return turns.select(id_col, F.col("turn").cast("long").alias("turn"), _digest(), F.left("role", F.lit(1)).alias("role"), shape.alias("fault"))


def _digest() -> Column:
    """Tells role and text apart, and puts turns of the same number in order."""
    return F.unhex(F.md5(F.to_json(F.struct("role", "text")))).alias("digest")


def _with_repeats(coded: DataFrame, id_col: str) -> DataFrame:
    """Call a turn duplicate if its role and text occur at an earlier turn number; null is the earliest."""
    first = coded.groupBy(F.col(id_col).alias("_id"), F.col("digest").alias("_digest")).agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    later = F.col("_first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first.turn"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    fault = F.when(later & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    return coded.join(first, same, "left").select(id_col, "turn", "digest", "role", fault.alias("fault"))


def _targets(enter: str, leave: str, length: int) -> Iterator[tuple[str, int]]:
    """Role strings that lead from one state to another, with the least cost of reaching their length; cheapest first."""
    found = []
    for size in range(2 * length + 4):
        for first in ("s", "") if enter == "" and size else ("",):
            text, state = first, first or enter
            while len(text) < size:
                state = _NEXT[state]
                text += state
            if state == leave:
                found.append((INSERT * max(0, size - length) + DELETE * max(0, length - size), text))
    for least, text in sorted(found):
        yield text, least


def _align(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """Cheapest edits of turns into target, first in ASCII, if they cost at most ``most``.

    ``cost[i][j]`` is for the turns from i and the roles from j. Cells whose offset alone makes the
    whole alignment cost more than ``most`` stay out.
    """
    n, m = len(turns), len(target)
    far = most + 1

    def drift(offset: int) -> int:
        return INSERT * offset if offset > 0 else -DELETE * offset
    cost = [[far] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if (i, j) == (n, m) or drift(j - i) + drift(m - n - j + i) > most:
                continue
            cost[i][j] = min((c + cost[x][y] for _, c, x, y in _steps(turns, target, i, j)), default=far)
    if cost[0][0] > most:
        return None
    i, j, edits = 0, 0, []
    while (i, j) != (n, m):
        letter, i, j = min((e, x, y) for e, c, x, y in _steps(turns, target, i, j) if c + cost[x][y] == cost[i][j])
        edits.append(letter)
    return cost[0][0], "".join(edits)


def _steps(turns: str, target: str, i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, its cost, next turn, next role). Turns in capitals break off, those written x have to go."""
    if i < len(turns):
        yield "D", DELETE, i + 1, j
        if j < len(target) and turns[i] != "x":
            extra = BROKEN_OFF if turns[i].isupper() else 0
            if turns[i].lower() == target[j]:
                yield "K", KEEP + extra, i + 1, j + 1
            if target[j] != "s":
                yield "R", REROLE + extra, i + 1, j + 1
    if j < len(target) and target[j] != "s":
        yield "I", INSERT, i, j + 1


@lru_cache(200_000)
def _block(turns: str, enter: str, leave: str) -> tuple[int, str] | None:
    """Cheapest edits of a block that lead from one state to another."""
    best = None
    for target, least in _targets(enter, leave, len(turns)):
        most = best[0] if best else DELETE * len(turns) + INSERT * 3
        if least > most:
            break
        found = _align(turns, target, most)
        best = min((x for x in (best, found) if x), default=None)
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best repair. Each turn is s, u, a or, by any other role, z; in capitals if it
    breaks off; x if it has to go."""
    states = {"": (0, "")}
    for at in range(0, len(turns), BLOCK):
        new = {}
        for leave in ("", "s", "u", "a"):
            ways = [(done, _block(turns[at:at + BLOCK], enter, leave)) for enter, done in states.items()]
            new[leave] = min(((done[0] + way[0], done[1] + way[1]) for done, way in ways if way), default=None)
        states = {state: best for state, best in new.items() if best}
    return min(best for state, best in states.items() if state in ("", "a"))


def _conversations(rows: DataFrame, id_col: str, order: list[str], each: Callable[[Any, Iterator[tuple]], Iterable[tuple]], columns: str) -> DataFrame:
    """Stream every conversation in order through ``each``, which returns rows of ``columns``; none is held whole."""
    names, schema = rows.columns, StructType([rows.schema[id_col], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names), strict=True))
        found = ((key, *out) for key, group in groupby(stream, itemgetter(0)) for out in each(key, group))
        while part := list(islice(found, 2_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), arrow, strict=True)], schema=arrow)
    return rows.repartition(id_col).sortWithinPartitions(id_col, *order).mapInArrow(run, schema)


def plan_repairs(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    ``turns`` has the id, turn, role and text. Returns the id, gaps (turn numbers missing between the
    first and the last), the number of blank, duplicate and truncated turns (a turn's first fault
    counts), illegal (neighbouring roles other than system-user, user-assistant and assistant-user),
    cost, and audit (the letters of all edits in order).

    Turns without a number come first. Null roles fit nowhere, null texts are blank, and turns with
    a null id are one conversation. An empty table gives an empty result.
    """
    def judge(_: Any, stream: Iterator[tuple]) -> Iterator[tuple]:
        faults, codes = Counter(), []
        gaps, illegal, before = 0, 0, None
        for _, turn, digest, role, fault in stream:
            if before:
                if fault != "blank" and before[:2] == (turn, digest):
                    fault = "duplicate"
                if turn is not None and before[0] is not None:
                    gaps += max(0, turn - before[0] - 1)
                illegal += f"{before[2]}{role}" not in ("su", "ua", "au")
            faults[fault] += 1
            code = role if role in ROLES else "z"
            codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
            before = turn, digest, role
        yield gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits("".join(codes))
    return _conversations(_with_repeats(_coded(turns, id_col), id_col), id_col, ["turn", "digest"], judge,
                          "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def apply_repairs(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, place, role, text) of the repaired turns, with places from 0; ``plans`` comes from the same turns.

    A conversation that is deleted whole has no rows.
    """
    def repair(_: Any, stream: Iterator[tuple]) -> Iterator[tuple]:
        _, _, _, _, _, audit = next(stream)
        place, state = 0, ""
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(stream)[3:5]
            if edit != "D":
                state = role[:1] if edit == "K" else _NEXT[state]
                yield place, role if edit == "K" else ROLES[state], text
                place += 1
    rows = turns.select(id_col, F.col("turn").cast("long").alias("turn"), _digest(), "role", "text", F.lit(None).cast("string").alias("audit"))
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "digest", "role", "text")]
    both = plans.select(id_col, *nothing, "audit").union(rows)
    return _conversations(both.select("*", F.col("audit").isNull().alias("is_turn")), id_col, ["is_turn", "turn", "digest"],
                          lambda key, stream: repair(key, (row[:6] for row in stream)), "place long, role string, text string")


def digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, sha256) of every conversation's ``role:text`` lines in the order of places, to compare them without their texts."""
    def sign(_: Any, stream: Iterator[tuple]) -> Iterator[tuple]:
        total = hashlib.sha256()
        for i, (_, _, role, text) in enumerate(stream):
            total.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield (total.hexdigest(),)
    return _conversations(turns.select(id_col, "place", "role", "text"), id_col, ["place"], sign, "sha256 string")
