"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicon voters fire on a whole word, pattern voters on how a
word begins. They are found among the words and word beginnings that labelled toxic texts have
and clean ones lack. A generative label model then estimates, without looking at the labels,
how accurate each voter is and how strongly voters repeat each other, and turns the votes into
the chance that a text is toxic. A linear classifier over all words and beginnings learns from
these chances and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import bounded_sample, map_batches, schema_with
from flowscope.session import reliable_checkpoint

BEGINNINGS = (4, 5, 6)
MAX_LABELLED, MAX_VOTERS, MAX_FEATURES = 20_000, 400, 4_000
#: Partitions over which the labelled texts are spread.
SAMPLE_PARTS = 32
#: Log-likelihood gain a feature needs; by chance, fewer than one in 20,000 features reach it.
MIN_EVIDENCE = 10.0
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The text's lower-cased words, and their beginnings marked with a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) >= n}


class LabelModel:
    """Accuracies and correlations of voters that fire or stay silent, by expectation maximisation."""

    def __init__(self, votes: np.ndarray, rounds: int = 30, prior: float = 0.1):
        """votes: (text, voter) of 0 and 1. ``prior`` is the share of toxic texts at the start."""
        n, fired = len(votes), votes.any(axis=1)
        centred = votes[fired] - votes[fired].mean(axis=0) if fired.any() else votes
        spread = np.sqrt((centred**2).mean(axis=0)) + 1e-9
        self.correlation = centred.T @ centred / max(len(centred), 1) / np.outer(spread, spread)
        # Voters that always fire together share one vote between them.
        self.own = 1 / np.maximum(1.0, (np.clip(self.correlation, 0, 1) ** 2).sum(axis=1))
        chance = np.where(fired, 0.9, prior / 10)
        for _ in range(rounds):
            toxic = chance.sum() + 2
            self.hit, self.false = (chance @ votes + 0.1) / toxic, ((1 - chance) @ votes + 0.1) / (n - toxic + 4)
            self.prior = float(np.clip(chance.mean(), 0.001, 0.5))
            chance = self.posterior(votes)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic, given its votes. A silent voter abstains; if all do, the text is likely clean."""
        weight = votes @ (np.log(self.hit / self.false) * self.own) + np.log(self.prior / (1 - self.prior))
        return np.where(votes.any(axis=1), 1 / (1 + np.exp(-np.clip(weight, -30, 30))), self.prior / 10)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts[int(toxic)].update(features(text))
    names = sorted({*counts[0], *counts[1]})
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in counts)], ["feature", "clean", "toxic"])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> dict[str, float]:
    """Weights of the linear classifier by feature; the empty name has the constant.

    Uses at most ``MAX_LABELLED`` labelled texts, those first in hash order. Without any toxic
    text the constant alone says that everything is clean.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    # Copies of one toxic text would make each of its rare words look telling.
    chosen = bounded_sample(rows, MAX_LABELLED).repartition(SAMPLE_PARTS, "text")
    sample = reliable_checkpoint(chosen.groupBy("text").agg(F.max("toxic").alias("toxic")))
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not size.get(1) or not size.get(0):
        return {"": 5.0 if size.get(1) else -5.0}
    counted = sample.mapInArrow(_count_features, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    lift = F.log((F.col("toxic") + 0.1) / size[1]) - F.log((F.col("clean") + 0.5) / size[0])
    share = size[1] / (size[0] + size[1])
    texts = F.col("toxic") + F.col("clean")
    evidence = sum((F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / (texts * expected))).otherwise(0.0)
                    for x, expected in (("toxic", share), ("clean", 1 - share))), F.lit(0.0))
    telling = counted.withColumn("lift", lift).where(evidence > MIN_EVIDENCE)
    best = telling.where("lift > 3").orderBy(F.desc(F.col("lift") * F.sqrt("toxic")), F.length("feature"), "feature").limit(MAX_VOTERS)
    voters = [r.feature for r in best.select("feature").collect()]
    strong = telling.orderBy(F.desc(F.abs("lift") * F.sqrt(F.col("toxic") + F.col("clean") / 10)), "feature").limit(MAX_FEATURES)
    names = sorted({*voters, *(r.feature for r in strong.select("feature").collect())})
    place = {x: i for i, x in enumerate(names)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(place[x] for x in features(t) if x in place) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["found"])
    found = [r.found for r in sample.select("text").mapInArrow(present, "found array<int>").collect()]  # at most MAX_LABELLED rows
    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
    col = np.concatenate([np.array(x, np.int64) for x in found])
    votes = np.zeros((len(found), len(voters)), np.float32)
    voter_at = np.full(len(names), -1)
    voter_at[[place[v] for v in voters]] = np.arange(len(voters))
    is_vote = voter_at[col] >= 0
    votes[row[is_vote], voter_at[col[is_vote]]] = 1
    target = LabelModel(votes).posterior(votes) if voters else np.full(len(found), size[1] / len(found))
    weight, constant = _logistic(row, col, target, len(names))
    return {"": constant} | {x: float(w) for x, w in zip(names, weight, strict=True) if abs(w) > 1e-4}


def _logistic(row: np.ndarray, col: np.ndarray, target: np.ndarray, n_features: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on soft labels, by Adam on all rows."""
    w, b = np.zeros(n_features), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    first, second = np.zeros(n_features + 1), np.zeros(n_features + 1)
    balance = np.where(target > 0.5, 0.5 / max(target.mean(), 0.01), 1.0)
    for step in range(1, steps + 1):
        score = np.bincount(row, w[col], minlength=len(target)) + b
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * balance / len(target)
        grad = np.append(np.bincount(col, error[row], minlength=n_features) + 1e-5 * w, error.sum())
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        change = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-10)
        w -= change[:-1]
        b -= change[-1]
    return w, b


def score_text(text: str | None, weights: dict[str, float]) -> float:
    """Chance between 0 and 1 that a text is toxic."""
    words = set(_WORD.findall(text.lower())) if text else set()
    found = {w for w in words if w in weights}
    found |= {b for n in BEGINNINGS for b in {w[:n] + "*" for w in words if len(w) >= n} if b in weights}
    return float(1 / (1 + np.exp(-np.clip(weights[""] + sum(map(weights.__getitem__, sorted(found))), -30, 30))))


def score_toxicity(docs: DataFrame, weights: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to every text.

    Null and empty texts get the classifier's constant. Columns of these names are replaced.
    """
    kept = docs.drop("score", "predicted")
    held = docs.sparkSession.sparkContext.broadcast(weights)
    text_at = kept.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = np.array([score_text(t, held.value) for t in batch.column(text_at).to_pylist()])
        new = [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "score", "predicted"])
    return map_batches(kept, run, schema_with(kept, "score double, predicted int"))
