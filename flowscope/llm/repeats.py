"""Finding repeated windows without listing every window of the corpus.

Neighbouring windows share nearly all their content, so they are handled in runs. Every window
has an anchor: the place with the smallest hash in its first part. Equal windows have equal
anchors wherever they stand, and the windows of a run share one. Two digits describe a run: its
core (the content that all its windows have) and its whole content. A core that occurs once rules
out the whole run; a whole content that occurs again settles it. Only runs at the edges of
repeated passages stay open. They are cut into shorter runs, down to single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.arrays import join_hash, map_batches, mix, passes, sliding_min, text_bytes
from flowscope.session import reliable_checkpoint, work_dir

#: (unit hashes, first unit of each text with the end appended) of texts.
Units = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units; anchors lie in their first ``spread`` units and hash ``gram`` units."""

    units: Units
    length: int
    spread: int
    gram: int


class Levels:
    """Hashes of all pieces of 1, 2, 4, ... units, from which any piece's hash follows."""

    def __init__(self, units: np.ndarray, longest: int):
        self.of, size = {1: units}, 1
        while size * 2 <= longest and len(self.of[size]) > size:
            self.of[size * 2] = join_hash(self.of[size][:-size], self.of[size][size:])
            size *= 2

    def at(self, starts: np.ndarray, length: int, large_first: bool = False) -> np.ndarray:
        """Hash of ``length`` units from each start; the two orders of pieces give two different hashes."""
        have = np.full(len(starts), np.uint64(length))
        sizes = [1 << i for i in range(length.bit_length()) if length >> i & 1]
        for size in reversed(sizes) if large_first else sizes:
            have = join_hash(have, self.of[size][starts])
            starts = starts + size
        return have


def unique_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, text) with a non-null number for each row that no other row has, in the order of ids.

    Ids serve as they are if they are all different; otherwise rows are numbered by id, then text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    if rows.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        return rows.select(F.col("id").alias("row"), "id", "text")
    return reliable_checkpoint(rows.orderBy(F.asc_nulls_last("id"), "text").select(F.monotonically_increasing_id().alias("row"), "id", "text"))


def stored(df: DataFrame) -> DataFrame:
    """Write a frame to the shared working folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, "repeats")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _natural_runs(units: np.ndarray, bounds: np.ndarray, levels: Levels, spec: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, anchor) of every run, as places in ``units``."""
    gram = levels.of[spec.gram]
    lowest = sliding_min((gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64), spec.spread)
    lowest = lowest[:len(units) - spec.length + 1]
    size = np.diff(bounds)
    first, last = bounds[:-1][size >= spec.length], bounds[1:][size >= spec.length] - spec.length
    cuts = np.unique(np.concatenate((np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, first, last + 1, [len(lowest)])))
    start, end = cuts[:-1], cuts[1:] - 1
    inside = start + spec.length <= bounds[np.searchsorted(bounds, start, "right")]
    start, end = start[inside], end[inside]
    return start, end, (lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _describe(start: np.ndarray, end: np.ndarray, anchor: np.ndarray, block: int, rows: np.ndarray, bounds: np.ndarray,
              levels: Levels, spec: Windows) -> pa.RecordBatch:
    """Digits of runs whose windows begin at most ``block`` places apart.

    Of equal runs the first counts for all. The others need no further comparison: they get zero
    copies and digits of their own, and neighbours among them become one.
    """
    text = np.searchsorted(bounds, start, "right") - 1
    nearest = (anchor - start) // block * block  # how far before the anchor the block's last window begins
    nearest = np.minimum(nearest, (anchor - end) // block * block)
    core = levels.at(anchor - nearest, spec.length - block + 1)
    shape = mix(((end - start) * spec.length + anchor - start).astype(np.uint64))
    whole = join_hash(join_hash(levels.at(start, spec.length, True), levels.at(end, spec.length, True)), shape)
    _, lead, copies = np.unique(whole, return_index=True, return_counts=True)
    count = np.zeros(len(whole), np.int64)
    count[lead] = copies
    out = {"core": core, "whole": whole, "row": rows[text], "start": start - bounds[text], "n": end - start + 1, "anchor": anchor - bounds[text], "copies": count}
    again = np.flatnonzero(count == 0)
    if len(again):
        row, begin, n = (out[k][again] for k in ("row", "start", "n"))
        heads = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (begin[1:] != begin[:-1] + n[:-1]))))
        n = np.add.reduceat(n, heads)
        keep = np.concatenate((np.flatnonzero(count), again[heads]))
        out = {k: v[keep] for k, v in out.items()}
        out["n"][-len(heads):] = n
        own = mix(out["row"][-len(heads):].astype(np.uint64) ^ mix(out["start"][-len(heads):].astype(np.uint64)))
        out["core"][-len(heads):] = out["whole"][-len(heads):] = own
    arrays = [pa.array(v.view(np.int64) if k in ("core", "whole", "row") else v.astype(np.int32)) for k, v in out.items()]
    return pa.RecordBatch.from_arrays(arrays, [*out])


_SCHEMA = "core long, whole long, row long, start int, n int, anchor int, copies int"


def _settle(described: DataFrame) -> DataFrame:
    """Runs that occur again, or may: (row, start, n, anchor, total, is_first, open).

    ``total`` counts the runs with the same content, ``is_first`` marks the one with the smallest
    (row, start), and ``open`` says that some of its windows may also occur in other runs. Runs are
    shuffled once, by core; equal runs of a batch have been merged, so a core that a third of all
    documents share doesn't flood its task.
    """
    core, whole = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    live = F.col("copies") > 0
    again = described.withColumns({"cores": F.sum("copies").over(core), "open": F.min("whole").over(core) != F.max("whole").over(core)})
    again = again.where("cores > 1 or copies = 0").withColumns({
        "total": F.sum("copies").over(whole), "lead": F.min(F.struct("row", "start")).over(whole)})
    return stored(again.select(
        "row", "start", "n", "anchor", F.when(live, F.col("total")).otherwise(2).alias("total"),
        (live & (F.struct("row", "start") == F.col("lead"))).alias("is_first"), (live & F.col("open")).alias("open")))


def repeated_runs(docs: DataFrame, spec: Windows) -> DataFrame:
    """Settle all windows of the documents (row, id, text) in their longest runs."""
    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, texts = batch.column(0).to_numpy(zero_copy_only=False), text_bytes(batch.column(1))
        for part in passes(map(len, texts), 1_000_000):
            order = np.argsort(rows[part], kind="stable")
            units, bounds = spec.units([texts[part][i] for i in order.tolist()])
            if np.diff(bounds).max() >= spec.length:
                levels = Levels(units, spec.length)
                yield _describe(*_natural_runs(units, bounds, levels, spec), spec.spread, rows[part][order], bounds, levels, spec)
    return _settle(map_batches(docs.select("row", "text"), scan, _SCHEMA))


def open_windows(docs: DataFrame, runs: DataFrame, spec: Windows, describe: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``describe(start, anchor, rows, bounds, units)`` to all windows of the open runs, in the order of (row, start)."""
    wanted = runs.where("open and is_first").groupBy("row").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs"))
    texts = packed(docs).join(wanted, "row").select("row", "data", "runs")

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, texts, runs = batch.column(0).to_numpy(zero_copy_only=False), unpacked(batch.column(1)), batch.column(2).to_pylist()
        for part in passes(map(len, texts), 1_000_000):
            order = np.argsort(rows[part], kind="stable") + part.start
            units, bounds = spec.units([texts[i] for i in order.tolist()])
            spans = [(bounds[i] + r["start"], r["n"], bounds[i] + r["anchor"]) for i, j in enumerate(order.tolist()) for r in sorted(runs[j], key=lambda r: r["start"])]
            start, n, anchor = np.array(spans).T
            each = np.repeat(np.arange(len(n)), n)
            yield describe(start[each] + np.arange(len(each)) - (np.cumsum(n) - n)[each], anchor[each], rows[order], bounds, units)
    return map_batches(texts, run, schema)


def shorter_runs(docs: DataFrame, runs: DataFrame, spec: Windows, block: int) -> DataFrame:
    """Cut the open runs into runs of up to ``block`` windows and settle these."""
    def describe(start: np.ndarray, anchor: np.ndarray, rows: np.ndarray, bounds: np.ndarray, units: np.ndarray) -> pa.RecordBatch:
        part = (anchor - start) // block
        heads = np.flatnonzero(np.concatenate(([True], (np.diff(start) != 1) | (np.diff(anchor) != 0) | (np.diff(part) != 0))))
        end = start[np.append(heads[1:], len(start)) - 1]
        return _describe(start[heads], end, anchor[heads], block, rows, bounds, Levels(units, spec.length), spec)
    return _settle(open_windows(docs, runs, spec, describe, _SCHEMA))


def packed(docs: DataFrame) -> DataFrame:
    """(row, id, data): texts as compressed UTF-8 for the shuffle; null is an empty text."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        data = pa.array([press.compress(t) for t in text_bytes(batch.column(2))], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], data], ["row", "id", "data"])
    return map_batches(docs.select("row", "id", "text"), run, "row long, id long, data binary")


def unpacked(column: pa.Array) -> list[bytes]:
    press = zstandard.ZstdDecompressor()
    return [press.decompress(x) for x in column.to_pylist()]


def covered(starts: list, length: int) -> list[tuple[int, int]]:
    """Union of the units under windows, given as (start, number of windows) pairs."""
    out: list[list[int]] = []
    for start, n in sorted(starts):
        end = start + n + length - 1
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def cut_documents(docs: DataFrame, hits: DataFrame, cut: Callable[[bytes, list], tuple], schema: str) -> DataFrame:
    """Apply ``cut(text, [(start, n), ...])`` to every document; ``hits`` has (row, start, n)."""
    spans = hits.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    both = packed(docs).join(spans, "row", "left").select("id", "data", "spans")

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = [[(s["start"], s["n"]) for s in x or ()] for x in batch.column(2).to_pylist()]
        made = zip(*map(cut, unpacked(batch.column(1)), starts), strict=True)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made)], names)
    names = [x.split()[0] for x in schema.split(", ")]
    return map_batches(both, run, schema)
