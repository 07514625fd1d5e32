"""Removal of repeated passages, compared with a direct reading of its definition."""

from collections import defaultdict

import pytest

from flowscope.llm import substring_dedup, suffix_dedup


def without_earlier_words(rows, length):
    """Words left in each document when those under a window that starts earlier are removed."""
    docs = sorted((i, (t or "").encode().split()) for i, t in rows)
    seen, out = set(), {}
    for i, words in docs:
        gone = set()
        for s in range(len(words) - length + 1):
            window = tuple(words[s:s + length])
            if window in seen:
                gone.update(range(s, s + length))
            seen.add(window)
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def without_repeated_bytes(rows, length):
    """Bytes left in each document when those under a string that also starts elsewhere are removed."""
    places = defaultdict(int)
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, t in texts:
        for s in range(len(t) - length + 1):
            places[t[s:s + length]] += 1
    out = {}
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if places[t[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        spans = sum(1 for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1]))
        out[i] = (len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("parts", [1, 5])
@pytest.mark.parametrize("length", [20, 7])
def test_repeated_words(spark, odd_texts, parts, length):
    docs = spark.createDataFrame(odd_texts, "doc_id long, text string").repartition(parts)
    found = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs, length=length).collect()}
    assert found == without_earlier_words(odd_texts, length)
    assert sum(r[1] for r in found.values()) > 500


@pytest.mark.parametrize("parts", [1, 5])
@pytest.mark.parametrize("length", [400, 100])
def test_repeated_bytes(spark, odd_texts, parts, length):
    docs = spark.createDataFrame(odd_texts, "doc_id long, text string").repartition(parts)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs, length=length).collect()}
    assert found == without_repeated_bytes(odd_texts, length)
    assert sum(r[1] for r in found.values()) > 500


def test_repeated_rows_and_ids(spark):
    text = " ".join(f"t{i}" for i in range(150))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, None), (1, "other", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    left = sorted((r.n_removed, r.n_words) for r in substring_dedup.remove_repeats(docs).collect())
    assert left == [(0, 1), (0, 150), (150, 150), (150, 150)]
    assert sorted(r.n_removed for r in suffix_dedup.remove_repeats(docs).collect()) == [0] + [len(text)] * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeats(docs).count() == 0
    assert suffix_dedup.remove_repeats(docs).count() == 0
