"""Removing byte strings that occur more than once, by a depth-limited radix sort of suffixes.

Suffixes only have to be told apart through their first ``LENGTH`` bytes. They are sorted in
passes from the most telling digit on. In the first pass a digit stands for about a hundred
neighbouring suffixes, then for ``BLOCK`` of them, then for one. After each pass only suffixes
that may still equal another one go on, so most of the corpus leaves after the first.
Groups left at the end are exactly the windows that occur more than once, and every byte under
such a window is removed, each copy included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from flowscope.llm.arrays import mix
from flowscope.llm.repeats import Windows, covered, cut_documents, repeated_runs, shorter_runs, unique_ids

LENGTH = 400
BLOCK = 16
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE[np.frombuffer(b"".join(texts), np.uint8)], np.concatenate(([0], np.cumsum([len(t) for t in texts])))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, start, n): the next n windows of ``length`` bytes from start occur elsewhere too.

    ``docs`` has (row, id, text) with different rows.
    """
    spec = Windows(byte_units, length, length // 2, min(8, 1 << (length // 2).bit_length() - 1))
    runs = repeated_runs(docs, spec)
    blocks = shorter_runs(docs, runs, spec, BLOCK)
    every = runs.union(blocks).union(shorter_runs(docs, blocks, spec, 1))
    return every.where("total > 1").select("row", "start", "n")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every document; kept is what is left, as bytes.

    Texts are UTF-8 bytes, null is empty, and matches never cross documents. A repeated row is a
    document like any other, so its text goes if it is long enough.
    """
    rows = unique_ids(docs, id_col, text_col)

    def cut(text: bytes, starts: list) -> tuple[int, int, int, bytes]:
        spans = covered(starts, length)
        kept, at = [], 0
        for start, end in spans:
            kept.append(text[at:start])
            at = end
        left = b"".join([*kept, text[at:]])
        return len(text), len(text) - len(left), len(spans), left
    out = cut_documents(rows, find_repeats(rows, length), cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)
