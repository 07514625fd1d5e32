"""Columns of the text-corpus jobs against plain readings of what they mean, over a whole small table."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash

from flowscope.llm import jobs
from flowscope.session import table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in table(spark, tables, "documents").collect()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def luhn(number):
    digits = [int(d) for d in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_benchmark_leaks(spark, tables, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for r in table(spark, tables, "benchmark").collect():
        item = words(r.text)
        for k in range(max(1, len(item) - 12) if item else 0):
            windows.setdefault(tuple(item[k:k + 13]), set()).add(str(r.item_id))
    lengths, found = {len(w) for w in windows}, {r.doc_id: r for r in jobs.benchmark_leaks(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        doc, hit, items = words(text), set(), set()
        for n in lengths:
            for at in range(len(doc) - n + 1):
                if tuple(doc[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    items |= windows[tuple(doc[at:at + n])]
        want = (len(doc), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(doc))
        assert tuple(found[i])[1:6] == want


def test_personal_data(spark, tables, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(re.sub("[^0-9]", "", x)) <= 19 and luhn(re.sub("[^0-9]", "", x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(re.sub("[^0-9]", "", x)) <= 15),
    }
    found = {r.doc_id: r for r in jobs.personal_data(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(k, m.start(), m.end()) for k, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m.group())]
        listed = [":".join(map(str, s)) for s in spans]
        counts = Counter(s[0] for s in spans)
        assert tuple(found[i])[1:6] == (*(counts[k] for k in kinds), digest(",".join(listed)))
        assert set(listed) <= set(found[i].spans.split(","))


def test_near_duplicates(spark, tables, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64(" ".join(words[k:k + 3]).encode(), seed=42).intdigest() for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed, group[i] = changed or least < group[i], least
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicates(spark, tables).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_languages_and_folds(spark, tables, texts):
    lang = {r.doc_id: r.lang for r in table(spark, tables, "documents").collect()}
    found = {r.doc_id: r for r in jobs.languages(spark, tables).collect()}
    assert found.keys() == texts.keys() and all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    held = [r.lang_pred == lang[i] for i, r in found.items() if r.held_out and lang[i] and re.search(r"[^\W\d_]", texts[i])]
    assert sum(held) >= 0.9 * len(held) > 0 and {r.lang_pred for r in found.values()} <= {*lang.values(), "und"}
