"""Language identification with interpolated Kneser-Ney character models.

Letters are lower-cased and folded into 63 classes (a-z and 37 shared ones for every other
letter); anything else becomes one space. So a language has at most 64**4 four-letter
sequences however large the corpus is, and a model has a fixed upper size. Counting covers
every training text: tasks count their own sequences and Spark adds the counts up.

A text gets the language whose model predicts its letters best, i.e. the lowest
cross-entropy per letter. The text is rejected if even that is too high. The limit is
calibrated for each language on the corpus counts: the model's own mean and spread.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import map_batches, passes, schema_with

CLASSES = 64
UNKNOWN = "und"
#: A text is rejected this far above a language's mean cross-entropy (nats), plus REJECT_SPREAD standard errors.
REJECT_MARGIN, REJECT_SPREAD = 0.75, 6.0


@lru_cache(1)
def _letter_classes() -> np.ndarray:
    """Class of every code point: 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % 37
    return table


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code of every 4-letter sequence, text it belongs to, whether the text has a letter).

    Runs of other characters count as one space; every text ends with one and is preceded by spaces.
    """
    joined = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letter_classes()[joined]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    letters, owner = letters[keep].astype(np.int32), owner[keep]
    has = np.zeros(len(texts), bool)
    has[owner[letters > 0]] = True
    if len(letters) < 4:
        return np.empty(0, np.int32), np.empty(0, np.int64), has
    size = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    code = letters.copy()
    for back in (1, 2, 3):
        earlier = np.concatenate((np.zeros(back, np.int32), letters[:-back]))
        code += np.where(place >= back, earlier, 0) * np.int32(CLASSES ** back)
    counted = has[owner]
    return code[counted], owner[counted], has


def count_sequences(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, code, n): how often each 4-letter sequence occurs in all texts of each language."""
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for lang in sorted(set(langs)):
                own = [t for t, x in zip(texts, langs, strict=True) if x == lang]
                for part in passes(map(len, own)):
                    codes, n = np.unique(_sequences(own[part])[0], return_counts=True)
                    have = sums.get(lang)
                    if have is not None:
                        both, at = np.unique(np.concatenate((have[0], codes)), return_inverse=True)
                        n = np.bincount(at, np.concatenate((have[1], n))).astype(np.int64)
                        codes = both
                    sums[lang] = np.stack((codes.astype(np.int64), n))
        for lang, (codes, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes), pa.array(n)], ["lang", "code", "n"])
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counted = rows.where("lang is not null and text is not null").mapInArrow(run, "lang string, code long, n long")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log-probabilities of the last letter of each sequence, per language.

    ``codes`` are the sorted codes of sequences seen in any language and ``seen`` their
    values; a sequence never seen is worth ``context`` of its first three letters plus
    ``lower`` of its last three.
    """

    langs: list[str]
    codes: np.ndarray
    seen: np.ndarray
    context: np.ndarray
    lower: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(cross-entropy per language, letters, has a letter) of every text."""
        codes, owner, has = _sequences(texts)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        new = np.flatnonzero(self.codes[at] != codes)
        length = np.bincount(owner, minlength=len(texts))
        total = np.empty((len(texts), len(self.langs)))
        for i in range(len(self.langs)):
            worth = self.seen[i][at]
            worth[new] = self.context[i][codes[new] // CLASSES] + self.lower[i][codes[new] % CLASSES**3]
            total[:, i] = np.bincount(owner, worth, minlength=len(texts))
        return -total / np.maximum(length, 1)[:, None], length, has


def _kneser_ney(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted part of each seen sequence, back-off weight of each context, and the lower-order model."""
    def discount(c: np.ndarray) -> float:
        ones, twos = (c == 1).sum(), (c == 2).sum()
        return float(np.clip(ones / max(ones + 2 * twos, 1), 0.1, 0.9))

    lower = np.full(CLASSES, 1 / CLASSES)
    for order in (1, 2, 3):  # lower orders count in how many contexts a sequence occurs, not how often
        follow = np.unique(codes % CLASSES ** (order + 1))
        kinds = np.bincount(follow % CLASSES**order, minlength=CLASSES**order).astype(float)
        d = discount(kinds[kinds > 0])
        table = kinds.reshape(-1, CLASSES)
        total, types = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(lower.reshape(-1, CLASSES), (len(table) * CLASSES // len(lower), 1))
        lower = np.where(total > 0, (np.maximum(table - d, 0) + d * types * shorter) / np.maximum(total, 1), shorter).ravel()
    d = discount(n)
    total = np.bincount(codes // CLASSES, n, minlength=CLASSES**3)
    types = np.bincount(codes // CLASSES, minlength=CLASSES**3)
    back_off = np.where(total > 0, d * types / np.maximum(total, 1), 1.0)
    return np.maximum(n - d, 0) / total[codes // CLASSES], back_off, lower


def fit(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Models of all languages of the labelled texts. Only sequence counts reach the driver: at most 64**4 per language."""
    counts = count_sequences(labelled, lang_col, text_col).toArrow()
    lang = np.array(counts["lang"].to_pylist(), object)
    code, n = counts["code"].to_numpy(), counts["n"].to_numpy()
    langs = sorted(set(lang))
    all_codes = np.unique(code)
    if not langs:
        langs, all_codes = [UNKNOWN], np.zeros(1, np.int64)
    seen, context, lower, mean, spread = [], [], [], [], []
    for x in langs:
        order = np.argsort(code[lang == x])
        own, times = code[lang == x][order], n[lang == x][order].astype(float)
        part, back_off, low = _kneser_ney(own, times) if len(own) else (own.astype(float), np.ones(CLASSES**3), np.full(CLASSES**3, 1 / CLASSES))
        worth = back_off[all_codes // CLASSES] * low[all_codes % CLASSES**3]
        worth[np.searchsorted(all_codes, own)] += part
        worth = np.log(worth)
        own_worth = -worth[np.searchsorted(all_codes, own)]
        weight = times / max(times.sum(), 1)
        mean.append((weight * own_worth).sum())
        spread.append(np.sqrt((weight * (own_worth - mean[-1]) ** 2).sum()))
        seen.append(worth.astype(np.float32))
        context.append(np.log(back_off).astype(np.float32))
        lower.append(np.log(low).astype(np.float32))
    return LanguageModel(langs, all_codes.astype(np.int32), np.array(seen), np.array(context), np.array(lower), np.array(mean), np.array(spread))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected to every row.

    Null texts and texts without a letter get ``und``, score 0 and are rejected. Columns of
    these names are replaced; all others are kept.
    """
    names = ("lang_pred", "score", "rejected")
    kept = docs.drop(*names)
    held = docs.sparkSession.sparkContext.broadcast(model)
    text_at = kept.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        m, texts = held.value, [t or "" for t in batch.column(text_at).cast(pa.large_string()).to_pylist()]
        for part in passes(map(len, texts)):
            entropy, letters, has = m.score(texts[part])
            best = entropy.argmin(axis=1)
            low = entropy[np.arange(len(best)), best]
            share = 1 / np.exp(-np.minimum((entropy - low[:, None]) * np.sqrt(np.maximum(letters, 1))[:, None], 50)).sum(axis=1)
            limit = m.mean[best] + REJECT_MARGIN + REJECT_SPREAD * m.spread[best] / np.sqrt(np.maximum(letters, 1))
            names_of = [m.langs[i] if ok else UNKNOWN for i, ok in zip(best, has, strict=True)]
            new = [pa.array(names_of, pa.string()), pa.array(np.where(has, share, 0.0)), pa.array(~has | (low > limit))]
            own = batch.slice(part.start, part.stop - part.start)
            yield pa.RecordBatch.from_arrays([*own.columns, *new], [*own.schema.names, *names])

    return map_batches(kept, run, schema_with(kept, "lang_pred string, score double, rejected boolean"))
