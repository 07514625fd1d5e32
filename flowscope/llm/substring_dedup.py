"""Removing repeated word sequences but the first, with prefix-partitioned suffix trees.

The suffixes of all texts would form one huge tree. It is built in parts: suffixes are split by
prefixes, and the more suffixes begin alike, the longer the prefixes that split them, so that each
part has about the same size. Spark's range partitioning finds these prefixes from a sample. In a
part, suffixes stand in order, and the number of words that neighbours share gives the inner nodes
of the part's tree. A node ``LENGTH`` words deep is a repeat; its earliest suffix stays and the
words under all others are removed.

Suffixes in runs that occur only once, or that wholly repeat an earlier run, are settled before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import word_hashes
from flowscope.llm.repeats import Levels, Windows, covered, cut_documents, open_windows, repeated_runs, stored, unique_ids

LENGTH = 20


def word_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    words, _, before = word_hashes(np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8), bounds)
    return words, before


def _suffixes(length: int):
    """Describe open suffixes by their words, four bytes each; of equal ones in a batch only the first is compared."""
    def describe(start: np.ndarray, anchor: np.ndarray, rows: np.ndarray, bounds: np.ndarray, units: np.ndarray) -> pa.RecordBatch:
        words = (units >> np.uint64(32)).astype(">u4")
        known = np.ones(len(start), bool)
        known[np.unique(Levels(units, length).at(start, length), return_index=True)[1]] = False
        labels = np.ascontiguousarray(words[start[:, None] + np.arange(length)])
        labels[known] = 0
        text = np.searchsorted(bounds, start, "right") - 1
        data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * length), len(labels), [None, pa.py_buffer(labels)])
        return pa.RecordBatch.from_arrays([data.cast(pa.binary()), pa.array(rows[text]), pa.array((start - bounds[text]).astype(np.int32)), pa.array(known)], ["label", "row", "start", "known"])
    return describe


def deep_nodes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Suffixes under nodes ``length`` words deep, but each node's first; rows come in the order of (label, row, start)."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        labels = np.frombuffer(b"".join(batch.column(0).to_pylist()), ">u4").reshape(-1, length)
        before = np.concatenate((labels[:1] + 1 if last is None else last, labels[:-1]))
        shared = (labels == before).cumprod(axis=1).sum(axis=1)  # words in common with the suffix before
        deep = pa.array(shared >= length)
        last = labels[-1:].copy()
        yield pa.RecordBatch.from_arrays([batch.column(1).filter(deep), batch.column(2).filter(deep)], ["row", "start"])


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, start, n): the next n windows of ``length`` words from start also start earlier.

    ``docs`` has (row, id, text) with different rows; a smaller row is earlier.
    """
    spec = Windows(word_units, length, max(1, length * 3 // 4), 1)
    runs = repeated_runs(docs, spec)
    suffixes = stored(open_windows(docs, runs, spec, _suffixes(length), "label binary, row long, start int, known boolean"))
    parts = suffixes.where("not known").select("label", "row", "start").repartitionByRange("label").sortWithinPartitions("label", "row", "start")
    repeats = parts.mapInArrow(lambda batches: deep_nodes(batches, length), "row long, start int")
    one = F.lit(1).alias("n")
    return (runs.where("not is_first").select("row", "start", "n")
            .union(repeats.select("row", "start", one)).union(suffixes.where("known").select("row", "start", one)))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_words, n_removed, kept) of every document; kept has the words left, joined by spaces, in UTF-8.

    Words are runs without ASCII white space; null has none. Documents count in the order of ids,
    repeated ids in the order of their texts, so of repeated rows one stays whole.
    """
    rows = unique_ids(docs, id_col, text_col)

    def cut(text: bytes, starts: list) -> tuple[int, int, bytes]:
        words = text.split()
        n, kept, at = len(words), [], 0
        for start, end in covered(starts, length):
            kept += words[at:start]
            at = end
        kept += words[at:]
        return n, n - len(kept), b" ".join(kept)
    out = cut_documents(rows, find_repeats(rows, length), cut, "id long, n_words long, n_removed long, kept binary")
    return out.withColumnRenamed("id", id_col)
