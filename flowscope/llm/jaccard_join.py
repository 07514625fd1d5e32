"""Groups of texts that share most of their word shingles, joined through signature trees.

A text's set holds its distinct word shingles. Two texts are linked if their sets' intersection is
at least ``percent`` of their union, and linked texts form groups. Every link counts, so the result
equals a comparison of all pairs.

Linked sets always share one of their rarest shingles: of n shingles, the rarest n - ceil(0.85 n) + 1.
Texts of about one length meet in a group for each such shingle, and shingles with the same texts
make one group. There only bitmaps of the sets meet. Nodes of a tree hold the OR of the bitmaps below
them, with the range of set sizes. Two nodes are taken apart only if the most that their sets could
overlap is enough for a link. Leaves that could be linked form clusters, and only within these the
sets themselves are compared, so each set is sent once.

Equal sets are joined beforehand, so any number of copies costs one set. A group too large for one
task is dealt into parts, and each two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import join_hash, map_batches, mix, passes, text_bytes, window_hashes, word_hashes
from flowscope.llm.components import connected_components
from flowscope.llm.repeats import stored, unique_ids
from flowscope.plans.sizing import broadcast_if_small
from flowscope.session import reliable_checkpoint

SHINGLE_WORDS = 4
PERCENT = 85

#: Shingles and texts that one part of a group may hold.
PART_SHINGLES, PART_TEXTS = 4_000_000, 8_000
#: Most rows that are broadcast to filter texts; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_FAN, _CHUNK = 8, 1024


def shingle_sets(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a shorter text is one shingle, one without words has none."""
    for part in passes(map(len, texts)):
        lowered = [t.lower() + b" " for t in texts[part]]
        starts = np.cumsum([0, *map(len, lowered)])
        words, _, bounds = word_hashes(np.frombuffer(b"".join(lowered), np.uint8), starts)
        grams = window_hashes(words, shingle_words)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= shingle_words:
                yield np.unique(grams[start:end - shingle_words + 1])
            else:
                yield window_hashes(words[start:end], end - start) if end > start else grams[:0]


def _digests(rows: DataFrame, shingle_words: int) -> DataFrame:
    """(row, id, n, digest) of every text's set."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = [(len(s), xxhash.xxh3_128_digest(s.tobytes())) for s in shingle_sets(text_bytes(batch.column(2)), shingle_words)]
        n, digest = zip(*sets, strict=True)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(digest)], ["row", "id", "n", "digest"])
    return map_batches(rows, run, "row long, id long, n long, digest binary")


def _rarity(rows: DataFrame, shingle_words: int) -> np.ndarray:
    """About how often shingles occur, on a logarithmic scale of one byte, by their hash's low bits.

    All texts are counted. Any fixed order of shingles finds all links; this one keeps groups small.
    """
    bits, block = 20, 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for s in shingle_sets(text_bytes(batch.column(0)), shingle_words):
                seen[(s & np.uint64(len(seen) - 1)).astype(np.int64)] += 1
        for i in range(0, len(seen), block):
            if seen[i:i + block].any():
                yield pa.RecordBatch.from_arrays([pa.array([i // block]), pa.array([seen[i:i + block].tobytes()])], ["block", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[i] = total.get(i, 0) + np.frombuffer(seen, np.uint32).astype(np.int64)
        for i, seen in total.items():
            level = np.minimum(255, 8 * np.log2(seen + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([level.tobytes()])], ["block", "level"])

    counted = rows.select("text").mapInArrow(count, "block long, seen binary")
    out = np.zeros(1 << bits, np.uint8)
    for r in counted.repartition("block").mapInArrow(add, "block long, level binary").collect():
        out[r["block"] * block:(r["block"] + 1) * block] = np.frombuffer(r["level"], np.uint8)
    return out


def rarest(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set of which any linked set has at least one."""
    order = np.argsort(levels[(shingles & np.uint64(len(levels) - 1)).astype(np.int64)], kind="stable")
    return shingles[order[:len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def meeting_places(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the groups where a set appears: one for each of its rarest shingles and size class.

    Classes double in size. A set that could be linked with the next class's appears there too.
    """
    size_class, rare = len(shingles).bit_length(), rarest(shingles, levels, percent)
    classes = [size_class, size_class + 1] if 100 * len(shingles) >= percent << size_class else [size_class]
    return np.concatenate([join_hash(rare, np.full(len(rare), c, np.uint64)) for c in classes])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bytes of a bitmap with at least four bits for each shingle."""
    bits = np.zeros(max(64, 4 << len(shingles).bit_length()), bool)
    bits[(shingles >> np.uint64(32) & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits)


class SignatureTree:
    """Bitmaps of sets, and above them levels of nodes with combined bitmaps and size ranges.

    Bits may stand for several shingles. A set's surplus is the number of its shingles beyond its
    bits, so two sets overlap in at most their common bits plus the smaller surplus.
    """

    def __init__(self, bitmaps: list[np.ndarray], sizes: np.ndarray, percent: int):
        width, self.percent = min(map(len, bitmaps)), percent
        maps = np.stack([np.bitwise_or.reduce(b.reshape(-1, width)) for b in bitmaps]).view(np.uint64)
        surplus = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, surplus)]
        while len(self.levels[-1][0]) > _FAN:
            maps, low, high, surplus = self.levels[-1]
            at = np.arange(0, len(maps), _FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(surplus, at)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes a and b could overlap enough."""
        maps, low, high, surplus = self.levels[level]
        most = np.minimum(high[a], high[b])
        fits = 100 * most >= self.percent * np.maximum(low[a], low[b])
        for part in range(0, len(a), 50_000):
            s = slice(part, part + 50_000)
            common = np.bitwise_count(maps[a[s]] & maps[b[s]]).sum(axis=1, dtype=np.int64)
            most[s] = np.minimum(most[s], common + np.minimum(surplus[a[s]], surplus[b[s]]))
        return fits & ((100 + self.percent) * most >= self.percent * (low[a] + low[b]))

    def below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of children, a's not after b's, that could still link."""
        step = np.arange(_FAN)
        left = np.repeat((a[:, None] * _FAN + step), _FAN, axis=1).ravel()
        right = np.tile((b[:, None] * _FAN + step), (1, _FAN)).ravel()
        there = (left <= right) & (right < len(self.levels[level - 1][0]))
        left, right = left[there], right[there]
        near = self.may_link(level - 1, left, right)
        return left[near], right[near]

    def reach(self, side: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """For each set, the first one that it reaches by pairs that may link and that ``linked`` confirms.

        Sides 0 and 1 are two parts of a group: only sets of different sides are compared then. Sets
        that are already known to reach each other aren't compared again.
        """
        label, both, top = np.arange(len(side)), side.any() and not side.all(), len(self.levels) - 1

        def join(a: np.ndarray, b: np.ndarray) -> None:
            order = np.argsort(a, kind="stable")
            sure = linked(a[order], b[order])
            for i, j in zip(a[order][sure].tolist(), b[order][sure].tolist(), strict=True):
                low, high = sorted((int(label[i]), int(label[j])))
                if low != high:
                    label[label == high] = low

        a, b = np.triu_indices(len(self.levels[top][0]))
        near = self.may_link(top, a, b)
        a, b = a[near], b[near]
        for level in range(top, 1, -1):
            a, b = self.below(level, a, b)
        for i in range(0, len(a), _CHUNK):
            x, y = a[i:i + _CHUNK], b[i:i + _CHUNK]
            if top:
                at = np.arange(0, len(label), _FAN)
                low, high = np.minimum.reduceat(label, at), np.maximum.reduceat(label, at)
                apart = ~((low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y]))
                x, y = self.below(1, x[apart], y[apart])
            unknown = (label[x] != label[y]) & ((side[x] != side[y]) | (not both))
            x, y = x[unknown], y[unknown]
            if len(x):
                first = np.unique(label[x] * len(label) + label[y], return_index=True)[1]
                join(x[first], y[first])
                rest = label[x] != label[y]
                rest[first] = False
                join(x[rest], y[rest])
        return label


def linked_sets(sets: list[np.ndarray], side: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set, the first of those that it reaches by links; sides are as in ``SignatureTree.reach``."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(len(names), bool)

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common, runs = np.empty(len(a), np.int64), [*np.flatnonzero(np.diff(a, prepend=-1)).tolist(), len(a)]
        for first, end in zip(runs, runs[1:], strict=False):
            own = codes[starts[a[first]]:starts[a[first] + 1]]
            marks[own] = True
            common[first:end] = [np.count_nonzero(marks[codes[starts[j]:starts[j + 1]]]) for j in b[first:end].tolist()]
            marks[own] = False
        return (100 + percent) * common >= percent * (sizes[a] + sizes[b])
    return SignatureTree([bitmap(s) for s in sets], sizes, percent).reach(side, linked)


def _cells(members: DataFrame) -> DataFrame:
    """(row, groups): every row's groups from (place, row, n), with the number of parts that each is dealt into."""
    parts = members.groupBy("place").agg(F.ceil(F.greatest(F.sum("n") / PART_SHINGLES, F.count("*") / PART_TEXTS)).alias("parts"))
    return reliable_checkpoint(members.join(parts, "place").groupBy("row").agg(F.collect_list(F.struct("place", "parts")).alias("groups")))


def _meet(texts: DataFrame, shingle_words: int, content: Callable[[np.ndarray], np.ndarray],
          reach: Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that ``reach`` finds among the texts of each group, whose sets travel as ``content``.

    ``texts`` has row, text and groups. Every two parts of a group meet in a cell of their own.
    """
    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(text_bytes(batch.column(1)), shingle_words)
        for row, s, groups in zip(batch.column(0).to_pylist(), sets, batch.column(2).to_pylist(), strict=True):
            sent, own = content(s).tobytes(), int(mix(np.array([row], np.int64).view(np.uint64))[0])
            for some in passes((len(sent) * g["parts"] for g in groups), 16_000_000):
                out = [(g["place"], min(own % g["parts"], j), max(own % g["parts"], j), int(own % g["parts"] > j), row, len(s), int(s[0] >> np.uint64(1)), sent)
                       for g in groups[some] for j in range(g["parts"])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["place", "i", "j", "side", "row", "n", "low", "content"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(stream, itemgetter(0, 1, 2)):
            held = sorted(group, key=lambda r: (int(np.log2(r[5]) * 4), r[6]))
            if len(held) > 1:
                side, rows, sizes = (np.array([r[i] for r in held]) for i in (3, 4, 5))
                label = reach([r[7] for r in held], sizes, side)
                other = np.flatnonzero(label != np.arange(len(label)))
                if len(other):
                    yield pa.RecordBatch.from_arrays([pa.array(rows[other]), pa.array(rows[label[other]])], ["a", "b"])

    cell = ["place", "i", "j"]
    sent = map_batches(texts, send, "place long, i long, j long, side long, row long, n long, low long, content binary")
    return sent.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(settle, "a long, b long").distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) of every document; component_id is the smallest id that links reach.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle is one shingle. Null and blank texts have none and are linked with nothing. Rows with
    repeated or null ids count as documents of their own; nulls come last, so a group's id is null
    only if all of its ids are. An empty table gives an empty result.
    """
    rows = unique_ids(docs, id_col, text_col)
    prints = stored(_digests(rows, shingle_words))
    classes = reliable_checkpoint(prints.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("lead")))
    copies = prints.join(classes.select(F.col("node").alias("row")), "row", "left_anti").select("row")
    distinct = rows.join(broadcast_if_small(copies, BROADCAST_ROWS), "row", "left_anti").select("row", "text")
    levels = rows.sparkSession.sparkContext.broadcast(_rarity(distinct, shingle_words))

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = text_bytes(batch.column(1))
        for part in passes(map(len, texts)):
            sets = list(shingle_sets(texts[part], shingle_words))
            keys = [meeting_places(s, levels.value, percent).view(np.int64) for s in sets]
            lengths = list(map(len, keys))
            columns = np.concatenate(keys), np.repeat(batch.column(0)[part].to_numpy(), lengths), np.repeat(list(map(len, sets)), lengths)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "row", "n"])

    def texts_of(members: DataFrame) -> DataFrame:
        return distinct.join(broadcast_if_small(_cells(members), BROADCAST_ROWS), "row")

    entries = stored(map_batches(distinct, place, "place long, row long, n long"))
    shared = entries.groupBy("place").agg(F.count("*").alias("texts"), F.sum("n").alias("total"), F.min("row").alias("first"),
                                          F.bit_xor(F.xxhash64("row")).alias("who")).where("texts > 1")
    groups = reliable_checkpoint(shared.groupBy("texts", "total", "first", "who").agg(F.min("place").alias("place")).select("place"))
    possible = _meet(texts_of(entries.join(broadcast_if_small(groups, BROADCAST_ROWS), "place")), shingle_words, bitmap,
                     lambda maps, sizes, side: SignatureTree([np.frombuffer(m, np.uint8) for m in maps], sizes, percent).reach(
                         side, lambda a, b: np.ones(len(a), bool)))
    clusters = connected_components(possible).select(F.col("component").alias("place"), F.col("node").alias("row"))
    links = _meet(texts_of(clusters.join(prints.select("row", "n"), "row")), shingle_words, lambda s: s,
                  lambda sets, sizes, side: linked_sets([np.frombuffer(s, np.uint64) for s in sets], side, percent))
    reached = connected_components(links)
    names = reached.join(classes.select(F.col("node").alias("component"), F.col("lead").alias("first")), "component").select("node", "first")
    labelled = classes.join(names, "node", "left").select("digest", F.coalesce("first", "lead").alias("component_id"))
    return prints.join(labelled, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
