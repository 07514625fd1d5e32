"""What each stage of the corpus pipeline keeps and changes, and that a broken run goes on where it ended."""

import os
import re

import pytest

import corpus_pipeline
from flowscope.llm import pii
from flowscope.session import child_dirs, table


def folded(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def leaked_share(words, windows):
    """Share of a text's words under any of the windows, by plain comparison."""
    hit = set()
    for n in {len(w) for w in windows}:
        for at in range(len(words) - n + 1):
            if tuple(words[at:at + n]) in windows:
                hit.update(range(at, at + n))
    return len(hit) / max(1, len(words))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_every_stage_takes_effect(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    tokens = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    start = table(spark, tables, "documents")
    kept = [{r.doc_id: r for r in start.collect()}]
    for i, (name, _) in enumerate(corpus_pipeline.STAGES[:4]):
        out = spark.read.parquet(*child_dirs(spark, f"{tmp_path}/{i}-{name}"))
        assert out.columns == start.columns
        kept.append({r.doc_id: r for r in out.collect()})
        assert kept[-1].keys() <= kept[-2].keys() and len(kept[-1]) > len(kept[0]) / 2
    raw, known, single, clean, masked = kept
    assert all(r == raw[i] for stage in (known, single, clean) for i, r in stage.items())
    texts = [r.text for r in single.values()]
    assert len(set(texts)) == len(texts) and {r.text for r in known.values()} >= set(texts)

    windows = set()
    for r in table(spark, tables, "benchmark").collect():
        words = folded(r.text)
        windows |= {tuple(words[k:k + 13]) for k in range(max(1, len(words) - 12))} - {()}
    assert {i for i, r in single.items() if leaked_share(folded(r.text), windows) < 0.05} == clean.keys()

    assert masked.keys() == clean.keys() and not any(pii.pattern_spans(r.text or "") for r in masked.values())
    assert all(masked[i].text == r.text for i, r in clean.items() if not re.search("[0-9@]", r.text or ""))
    assert sorted(r.doc_id for r in tokens) == sorted(masked) and all(r.lossless for r in tokens)


def test_broken_run_goes_on(spark, tmp_path, monkeypatch):
    spark.range(5).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def stage(name, broken=()):
        def apply(spark, docs, tables_dir):
            calls.append(name)
            if calls.count(name) in broken:
                # Made to fail while it writes, so that an unfinished folder stays behind.
                return docs.selectExpr("if(id = 3, raise_error('lost'), id) AS id")
            return docs.where("id > 0")
        return name, apply
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", broken=[1]), stage("third")])
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    for _ in range(2):
        assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run")).count() == 4
    assert calls == ["first", "second", "second", "third"]
