"""Near-duplicate detection on SimHash fingerprints, with a covering code as meeting points.

Every text gets a 64-bit fingerprint: bit b is set if it is set in more than half of the
text's word-shingle hashes (XXH64, seed 42). Texts whose fingerprints differ in at most
``DISTANCE`` bits are linked, and linked texts form groups.

Links are found without comparing all pairs. Two 23-bit blocks of the fingerprint are each
covered by the binary Golay code, whose 4,096 codewords lie within 3 bits of every word.
The anchors are pairs of codewords. A fingerprint lives at its nearest anchor and is also
copied to every anchor that a fingerprint at most ``DISTANCE`` bits away could live at, i.e.
those within the covering radius plus the threshold, which is about 60 copies. So linked
fingerprints always meet at an anchor. Only distinct fingerprints take part, so any number
of exact copies costs one row, and an anchor reports a star of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import map_batches, passes, text_bytes
from flowscope.llm.components import connected_components
from flowscope.session import reliable_checkpoint

SHINGLE_WORDS = 3
DISTANCE = 2
#: Fingerprints that one task places at anchors, and how many such tasks there are at most.
PRINTS_PER_TASK, MAX_TASKS = 20_000, 20_000

_BLOCK, _RADIUS, _GENERATOR = 23, 3, 0b101011100011  # Golay code [23, 12, 7]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text's lower-cased word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(digests), 65_536):
        ones += np.unpackbits(digests[i:i + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the fingerprint of every text as a signed 64-bit number."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fps = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])
    ids = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(ids, run, "id long, fp long")


@lru_cache(1)
def _code() -> tuple[np.ndarray, np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Nearest-codeword errors by syndrome, and per radius each error's neighbouring codewords."""
    words = np.zeros(1, np.int64)
    for i in range(_BLOCK - 11):
        words = np.concatenate((words, words ^ (_GENERATOR << i)))
    bits = [0] + [1 << i for i in range(_BLOCK)]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    by_syndrome = np.zeros(2048, np.int64)
    by_syndrome[_syndrome(errors)] = errors
    near = {}
    weight = np.bitwise_count(by_syndrome[:, None] ^ words[None, :])
    for radius in (_RADIUS, _RADIUS + 1, _RADIUS + 2):
        at, which = np.nonzero(weight <= radius)
        near[radius] = (np.searchsorted(at, np.arange(2049)), words[which])
    return by_syndrome, words, near


def _syndrome(values: np.ndarray) -> np.ndarray:
    rest = values.copy()
    for i in range(_BLOCK - 1, 10, -1):
        rest = np.where(rest >> i & 1, rest ^ (_GENERATOR << (i - 11)), rest)
    return rest


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows repeated ``counts`` times, and for each copy ``first`` plus its number."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(len(row))


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For fingerprints: (row, anchor, is home) of every anchor where they have to appear."""
    by_syndrome, _, near = _code()
    low = fps.view(np.int64) & (1 << _BLOCK) - 1
    high = fps.view(np.int64) >> _BLOCK & (1 << _BLOCK) - 1
    s_low, s_high = _syndrome(low), _syndrome(high)
    home_low, home_high = low ^ by_syndrome[s_low], high ^ by_syndrome[s_high]
    rows, found = [], []
    for r_low, r_high in ((5, 3), (4, 4), (3, 5)):
        start, words = near[r_low]
        row, at = _spread(start[s_low], start[s_low + 1] - start[s_low])
        to_low = home_low[row] ^ words[at]
        start, words = near[r_high]
        again, at = _spread(start[s_high[row]], start[s_high[row] + 1] - start[s_high[row]])
        rows.append(row[again])
        found.append(to_low[again] << _BLOCK | home_high[row[again]] ^ words[at])
    pairs = np.unique(np.stack((np.concatenate(rows), np.concatenate(found)), axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1], pairs[:, 1] == (home_low << _BLOCK | home_high)[pairs[:, 0]]


def _stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as many links to each local group's smallest member as it has others."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b, label = ends[:len(left)], ends[len(left):], np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = np.minimum(new, new[label])
        if (new == label).all():
            break
        label = new
    other = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[other], nodes[label[other]]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links at anchors, from rows sorted by (anchor, visitors last); keeps one anchor's residents."""
    last, home_fp = None, np.empty(0, np.int64)
    for batch in batches:
        anchor, visitor, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(anchor):
            continue
        home = ~visitor.astype(bool)
        carried = len(home_fp) if last == anchor[0] else 0
        h_anchor = np.concatenate((np.full(carried, anchor[0]), anchor[home]))
        h_fp = np.concatenate((home_fp[:carried], fp[home]))
        first, end = np.searchsorted(h_anchor, anchor), np.searchsorted(h_anchor, anchor, "right")
        out = []
        for part in passes(end - first, 2_000_000):
            row, at = _spread(first[part], (end - first)[part])
            row += part.start
            near = (np.bitwise_count((fp[row] ^ h_fp[at]).view(np.uint64)) <= distance) & (fp[row] != h_fp[at])
            if near.any():
                out.append(_stars(fp[row[near]], h_fp[at[near]]))
        if out:
            a, b = _stars(np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out]))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        last = anchor[-1]
        keep = h_anchor == last
        home_fp = h_fp[keep]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Group texts by SimHash: (id, fingerprint as 16 hex digits, component_id = the group's smallest id).

    Null and empty texts have fingerprint zero and are linked like any other. Repeated and null ids
    are kept as rows, and a group with only null ids has none itself; an empty table gives an empty result. ``distance`` is at most 2, which
    is what the anchors cover.
    """
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"distance must lie between 0 and {DISTANCE}")
    prints = reliable_checkpoint(with_fingerprints(docs, id_col, text_col, shingle_words))
    nodes = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    # Each fingerprint becomes about 60 rows, so small partitions are worth their while.
    parts = min(1 + prints.count() // PRINTS_PER_TASK, MAX_TASKS)

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fps = batch.column(0).to_numpy(zero_copy_only=False)
        for i in range(0, len(fps), 20_000):
            row, anchor, home = anchors(fps[i:i + 20_000])
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(~home), pa.array(fps[i:][row])], ["anchor", "visitor", "fp"])

    placed = map_batches(nodes.select("fp").repartition(parts, "fp"), place, "anchor long, visitor boolean, fp long")
    met = placed.repartition("anchor").sortWithinPartitions("anchor", "visitor")
    links = met.mapInArrow(lambda batches: _links(batches, distance), "a long, b long").distinct()
    groups = connected_components(links).withColumnRenamed("node", "fp")
    # Only linked fingerprints share a smallest id; any other has its own.
    linked = nodes.join(groups, "fp")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    shared = linked.join(smallest, "component").select("fp", "group_id", F.lit(True).alias("linked"))
    labelled = nodes.join(shared, "fp", "left").select("fp", F.when(F.col("linked"), F.col("group_id")).otherwise(F.col("first_id")).alias("component_id"))
    return prints.join(labelled, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
