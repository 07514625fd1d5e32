"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton recognises every run of words that occurs in any item. A document's words are
streamed through it, which gives at each word the longest run ending there that some item
contains. Runs of at least ``WINDOW`` words are leaked benchmark text, as is every whole item
that is shorter. Words that no item has reset the automaton, so only stretches of known words
are walked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import map_batches

WINDOW = 13
#: A document is contaminated if at least one word in so many belongs to leaked text.
COVERAGE = 20
#: Item words in one automaton; a larger benchmark is applied in several blocks.
BLOCK_WORDS = 1_000_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256))
_WORD = re.compile(rb"[^ ]+")


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in sequence]) for item, sequence in items if sequence]
        for _, sequence in coded:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.short = [0] * len(self.next)  # longest whole item under the window length that ends in a state
        self.items: dict[tuple[int, int], set[str]] = {}
        self.least = min((len(s) for _, s in coded), default=window)
        self.least = min(self.least, window)
        for item, sequence in coded:
            for state, matched in self._walk(sequence):
                if matched >= window:
                    self._name(self._cut(state, window), window, item)
            if len(sequence) < window:
                state = self._cut(state, len(sequence))
                self.short[state] = max(self.short[state], len(sequence))
                self._name(state, len(sequence), item)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = max(self.short[state], self.short[self.link[state]])

    def _name(self, state: int, length: int, item: str | None) -> None:
        known = self.items.setdefault((state, length), set())
        if item is not None:
            known.add(item)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter contexts of ``target`` that follow ``state`` a state of their own."""
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def _cut(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a longer match."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _walk(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and the length of the longest run that ends there."""
        state = matched = 0
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            yield state, matched

    def find(self, text_words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Disjoint word spans [start, end) of leaked text, and the items found."""
        ids = np.fromiter(map(self.ids.get, text_words, repeat(-1)), np.int64, len(text_words))
        edge = np.diff(np.concatenate(([0], (ids >= 0).view(np.int8), [0])))
        first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        spans: list[list[int]] = []
        found: set[str] = set()
        for a, b in zip(first[end - first >= self.least].tolist(), end[end - first >= self.least].tolist(), strict=True):
            for at, (state, matched) in enumerate(self._walk(ids[a:b].tolist()), a + 1):
                hit = 0
                if matched >= self.window:
                    hit = matched
                    found |= self.items[self._cut(state, self.window), self.window]
                if self.short[state]:
                    hit = max(hit, self._short_items(state, matched, found))
                if hit:
                    start = at - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, at])
        return spans, found

    def _short_items(self, state: int, matched: int, found: set[str]) -> int:
        """Longest whole short item that ends here; notes all of them."""
        longest = 0
        while state > 0 and self.short[state]:
            for length in range(self.length[self.link[state]] + 1, min(self.length[state], matched, self.window - 1) + 1):
                if (state, length) in self.items:
                    found |= self.items[state, length]
                    longest = max(longest, length)
            state = self.link[state]
        return longest


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata of at most about BLOCK_WORDS item words each, read item by item."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        sequence = words(row[1])
        if sequence and size + len(sequence) > BLOCK_WORDS and block:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        if sequence:
            block.append((row[0], sequence))
            size += len(sequence)
    if block:
        yield ItemAutomaton(block, window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add n_words, leak_spans (word positions), leak_items and contaminated to every document.

    Null and empty texts have no words and no leaks. An item without words matches nothing; an
    item without an id still marks words but isn't named. Items given twice count once. Columns
    of these names are replaced. A larger benchmark only adds passes in place, never a shuffle.
    """
    made = ("n_words", "leak_spans", "leak_items")
    out = docs.drop(*made, "contaminated").withColumns({
        "n_words": F.lit(0).cast("long"), "leak_spans": F.array().cast("array<array<long>>"), "leak_items": F.array().cast("array<string>")})
    text_at = out.columns.index(text_col)
    for automaton in [*_item_blocks(benchmark, item_col, item_text_col, window)] or [ItemAutomaton([], window)]:
        held = docs.sparkSession.sparkContext.broadcast(automaton)

        def run(batch: pa.RecordBatch, held=held) -> Iterator[pa.RecordBatch]:
            n, spans, items = [], [], []
            for text, old, known in zip(batch.column(text_at).to_pylist(), *(c.to_pylist() for c in batch.columns[-2:]), strict=True):
                sequence = words(text)
                new, found = held.value.find(sequence)
                n.append(len(sequence))
                spans.append(merge(old + new) if old else new)
                items.append(sorted({*known, *found}))
            types = [f.type for f in batch.schema][-3:]
            new = [pa.array(x, t) for x, t in zip((n, spans, items), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], batch.schema.names)
        out = map_batches(out, run, out.schema)
    hit = F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return out.withColumn("contaminated", (hit > 0) & (COVERAGE * hit >= F.col("n_words")))


def merge(spans: list[list[int]]) -> list[list[int]]:
    """Union of spans as disjoint ones in order."""
    out: list[list[int]] = []
    for start, end in sorted(map(list, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def cut_spans(text: str | None, spans: list[list[int]]) -> str | None:
    """The text without the words in ``spans``; everything between other words stays."""
    if not text or not spans:
        return text
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
    out, at = [], 0
    for start, end in spans:
        out.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")


def remove_leaks(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the leaked spans out of contaminated documents; all other texts stay as they are."""
    cut = F.udf(cut_spans, "string")
    return found.withColumn(text_col, F.when(F.col("contaminated"), cut(text_col, "leak_spans")).otherwise(F.col(text_col)))
