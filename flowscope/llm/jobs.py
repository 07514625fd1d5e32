"""Text-corpus operators applied to a folder of tables.

Every job reads whole tables and whole texts. ``documents`` has doc_id, text, lang and source;
``labels`` has quality and toxic for some of them; ``benchmark`` has test items and ``pages`` raw HTML.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import (
    decontamination,
    filter_audit,
    html_extraction,
    jaccard_join,
    language_id,
    pii,
    quality_rules,
    sentencepiece_sampling,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from flowscope.llm.arrays import bounded_sample
from flowscope.session import table

PIECES_FILE = "piece_bpe_32k.model"


def pieces_path() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def _fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Documents of at most ``most`` labels. Only these labels travel, so no text is shuffled."""
    return docs.join(F.broadcast(bounded_sample(labels, most)), "doc_id")


def sampled_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as sampled SentencePiece ids, and whether they decode to the same text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = sentencepiece_sampling.encode(docs, model_path or pieces_path())
    return coded.select("doc_id", "piece_ids", "n_pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where((_fold(5) != 0) & F.col("toxic").isin(0, 1))
    weights = toxicity.fit(_labelled(docs, labels, toxicity.MAX_LABELLED).select("text", "toxic"))
    return toxicity.score_toxicity(docs, weights).select("doc_id", "held_out", "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text found in every document, and whether it is enough to call it contaminated."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("leak_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]).alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leak_items"), ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform("pattern_spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("pattern_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base limits and learned rules keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    labelled = quality_rules.with_statistics(_labelled(docs, labels, quality_rules.MAX_LABELLED))
    judged = quality_rules.judge(quality_rules.with_statistics(docs), quality_rules.fit(labelled))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def repeated_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 20-word sequences that occur earlier in the corpus."""
    kept = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.extract_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur elsewhere in the corpus."""
    kept = suffix_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    model = language_id.fit(docs.where("not held_out and lang is not null"))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes in every order of them, per source, and the labelled texts lost."""
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.interactions(filter_audit.failed_filters(table(spark, tables_dir, "documents")).join(labels, "doc_id", "left"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts with mostly the same word shingles."""
    return jaccard_join.similar_groups(table(spark, tables_dir, "documents"))
