"""Quality rules: text statistics and a learned decision list that becomes a Spark expression.

Every text gets plain statistics. From labelled texts, sequential covering learns rules for bad
texts one after another: a rule grows by the threshold that separates best, is pruned on other
texts, and the texts it covers are set aside. A person can read the list, and Spark evaluates it
as ordered CASE WHEN branches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import bounded_sample, map_batches, mix, passes, schema_with, text_bytes, window_hashes, word_hashes

REPEAT_WORDS = 5
MAX_LABELLED = 20_000
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_stops", "n_lines", "n_kinds")

#: What rules may test: shares of the counts, so that a threshold means the same for short and long texts.
FEATURES = {
    "words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "sentence_ends_per_word": "n_stops / greatest(n_words, 1)",
    "distinct_words_share": "n_kinds / greatest(n_words, 1)",
}


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL, _UPPER, _DIGIT, _STOP = _table(b"#*$%&|<>"), _table(bytes(range(65, 91))), _table(b"0123456789"), _table(b".?!")


def _duplicate_lines(text: bytes) -> tuple[int, int]:
    """(lines with a word that equal an earlier one, lines with a word)."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines)), len(lines)


def _statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))

    def count(which: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(which, dtype=np.int64)))[bounds])

    words, _, before = word_hashes(data, bounds)
    n_words = np.diff(before)
    owner = np.repeat(np.arange(len(texts)), n_words)
    out = {"n_words": n_words, "n_symbols": count(_SYMBOL[data]), "n_upper": count(_UPPER[data]), "n_digits": count(_DIGIT[data]), "n_stops": count(_STOP[data])}
    white = count((data == 32) | (data >= 9) & (data <= 13)) - 1
    out["word_chars"] = count((data & 0xC0) != 0x80) - 1 - white  # bytes that begin a code point
    seed = mix(owner.astype(np.uint64) + np.uint64(1))
    out["n_kinds"] = np.bincount(owner[np.unique(words ^ seed, return_index=True)[1]], minlength=len(texts)) if len(words) else n_words
    covered = np.zeros(len(words) + 1, np.int64)
    windows = window_hashes(words, REPEAT_WORDS)
    inside = np.flatnonzero(owner[:len(windows)] == owner[REPEAT_WORDS - 1:]) if len(windows) else np.empty(0, np.int64)
    if len(inside):
        _, at, n = np.unique(windows[inside] ^ seed[inside], return_inverse=True, return_counts=True)
        again = inside[n[at] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + REPEAT_WORDS, -1)
    repeated = np.concatenate(([0], np.cumsum(np.cumsum(covered)[:-1] > 0)))
    out["n_repeat_words"] = np.diff(repeated[before])
    lines = np.array([_duplicate_lines(t) for t in texts]).reshape(-1, 2)
    return out | {"n_dup_lines": lines[:, 0], "n_lines": lines[:, 1]}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its statistics; null is an empty text.

    n_words (runs without ASCII white space), word_chars (their code points), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in 5-word windows that the
    text has twice or more) and a few more. All other columns are kept.
    """
    kept = docs.drop(*_COUNTS)
    text_at = kept.columns.index(text_col)
    schema = schema_with(kept.drop(text_col), ", ".join(f"{name} long" for name in _COUNTS))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = text_bytes(batch.column(text_at))
        for part in passes([len(t) + 1 for t in texts]):
            found = _statistics(texts[part])
            own = batch.slice(part.start, part.stop - part.start)
            columns = [c for i, c in enumerate(own.columns) if i != text_at]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(found[x].astype(np.int64)) for x in _COUNTS)], schema.names)
    return map_batches(kept, run, schema)


Rule = list[tuple[str, str, float]]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for name, side, limit in rule:
        out &= values[name] >= limit if side == ">=" else values[name] <= limit
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> Rule:
    """Add the condition with the highest information gain until only bad texts are left."""
    rule: Rule = []
    covered = np.ones(len(bad), bool)
    while len(rule) < most and not bad[covered].all():
        p, n = bad[covered].sum(), (~bad[covered]).sum()
        best = (0.0, None)
        for name, x in values.items():
            for limit in np.unique(np.quantile(x[covered & bad], np.linspace(0, 1, 33))):
                for side, now in ((">=", covered & (x >= limit)), ("<=", covered & (x <= limit))):
                    p1, n1 = bad[now].sum(), (~bad[now]).sum()
                    if p1 and (p1 < p or n1 < n):
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > best[0] + 1e-9:
                            best = gain, (name, side, float(limit))
        if best[1] is None:
            break
        rule.append(best[1])
        covered = _covers(rule, values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 20) -> list[Rule]:
    """Ordered rules for bad texts. Every third text only serves to prune and to accept a rule."""
    rules: list[Rule] = []
    test = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < most and (bad & left & ~test).sum() >= 5:
        grow = left & ~test
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow])

        def worth(r: Rule, use=left & test) -> float:
            covered = _covers(r, values) & use
            p, n = (bad & covered).sum(), (~bad & covered).sum()
            return (p - n) / (p + n) if p + n else -1.0
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def fit(labelled: DataFrame, label_col: str = "quality") -> list[Rule]:
    """Learn rules from statistics with a label (1 good, 0 bad), at most MAX_LABELLED rows in hash order."""
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).alias("label"), *(F.expr(x).alias(k) for k, x in FEATURES.items()))
    table = bounded_sample(rows, MAX_LABELLED).toArrow()
    values = {k: table[k].to_numpy() for k in FEATURES}
    return learn_rules(values, table["label"].to_numpy() == 0) if table.num_rows else []


def rule_expression(rules: list[Rule]) -> Column:
    """Number of the first rule that a text meets, from 1; null if it meets none."""
    out = F.lit(None).cast("int")
    for i, rule in reversed([*enumerate(rules, 1)]):
        met = F.lit(True)
        for name, side, limit in rule:
            value = F.expr(FEATURES[name])
            met &= value >= limit if side == ">=" else value <= limit
        out = F.when(met, F.lit(i)).otherwise(out)
    return out


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed (under 10 words, or over a fifth of them repeated), rule and kept."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("rule", rule_expression(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
