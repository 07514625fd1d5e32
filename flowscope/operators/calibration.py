"""Calibration of detector confidences: how often a score of a given height is right."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.flows import copies_once

#: Confidences from 0 to 1 fall into this many cells, on which scores meet their piece of the curve.
CELLS = 4096

_BLOCKS = "run_id string, low double, high double, hits long, n long"


def _rising(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring blocks of a run until their hit rates rise; rows come in the order of (run_id, low)."""
    blocks: list[tuple] = []
    for batch in batches:
        for run, low, high, hits, n in batch.itertuples(index=False, name=None):
            while blocks and blocks[-1][0] == run and blocks[-1][3] * n >= hits * blocks[-1][4]:
                _, low, _, more_hits, more = blocks.pop()
                hits, n = hits + more_hits, n + more
            blocks.append((run, low, high, hits, n))
    yield pd.DataFrame(blocks, columns=["run_id", "low", "high", "hits", "n"])


def calibration_curve(judged: DataFrame) -> DataFrame:
    """The never-falling step curve of each run that fits its hits best, by least squares.

    ``judged`` has run_id, confidence and hit (boolean). A row of the curve says that confidences from
    ``low`` to ``high`` are right with chance ``rate``. Equal confidences are counted before the
    shuffle, then neighbours merge within ranges of confidence. Only blocks whose rates rise within
    their range meet in one task per run: with n judged scores, there are at most about n^(2/3) different
    rates in a rising row.
    """
    counts = judged.groupBy("run_id", "confidence").agg(F.sum(F.col("hit").cast("long")).alias("hits"), F.count("hit").alias("n"))
    points = counts.select("run_id", F.col("confidence").alias("low"), F.col("confidence").alias("high"), "hits", "n")
    parts = points.repartitionByRange("run_id", "low").sortWithinPartitions("run_id", "low").mapInPandas(_rising, _BLOCKS)
    whole = parts.repartition("run_id").sortWithinPartitions("run_id", "low").mapInPandas(_rising, _BLOCKS)
    return whole.select("run_id", "low", "high", (F.col("hits") / F.col("n")).alias("rate"))


def _cell(confidence: Column) -> Column:
    return F.floor(F.least(F.greatest(confidence, F.lit(0.0)), F.lit(1.0)) * CELLS)


def calibrate(scores: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``calibrated`` to every distinct score; null in runs without a curve.

    Between two steps of the curve the value follows a straight line; beyond its ends it stays level.
    """
    along = Window.partitionBy("run_id").orderBy("low")
    pieces = curve.select(
        "run_id", "high", "rate", F.when(F.row_number().over(along) > 1, F.col("low")).alias("from"),
        F.lead("low").over(along).alias("next_low"), F.lead("rate").over(along).alias("next_rate"))
    first, last = _cell(F.coalesce("from", F.lit(0.0))), _cell(F.coalesce("next_low", F.lit(1.0)))
    pieces = pieces.withColumn("cell", F.explode(F.sequence(first, last)))
    once = copies_once(scores.select("run_id", "flow_id", "predicted_class", "confidence"), ["run_id", "flow_id"])
    s, p = once.withColumn("cell", _cell(F.col("confidence"))).alias("s"), pieces.alias("p")
    c = F.col("s.confidence")
    here = (F.col("s.run_id") == F.col("p.run_id")) & (F.col("s.cell") == F.col("p.cell")) & (
        F.col("from").isNull() | (c >= F.col("from"))) & (F.col("next_low").isNull() | (c < F.col("next_low")))
    slope = (F.col("next_rate") - F.col("rate")) / (F.col("next_low") - F.col("high"))
    between = F.least(F.col("rate") + slope * (c - F.col("high")), F.col("next_rate"))
    value = F.when((c <= F.col("high")) | F.col("next_low").isNull(), F.col("rate")).otherwise(between)
    return s.join(p, here, "left").select("s.run_id", "s.flow_id", "s.predicted_class", "s.confidence", value.alias("calibrated"))
