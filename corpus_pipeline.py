"""From raw documents to training tokens in five stages.

1. Language ID: documents in no known language go.
2. Near duplicates: one document of each group stays, the one with the smallest id.
3. Decontamination: documents with too much benchmark text go.
4. Personal data: each find is replaced by its kind.
5. Tokens: sampled SentencePiece ids of the remaining texts.

Each stage works on all that the one before has kept, and its result is written before the next
one begins. A run that breaks off goes on from there if the next one gets the same folder, so it
loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import decontamination, language_id, pii, sentencepiece_sampling, simhash
from flowscope.llm.jobs import pieces_path
from flowscope.session import child_dirs, path_exists, reliable_checkpoint, table, work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the models recognise."""
    model = language_id.fit(docs)
    return language_id.identify(docs, model).where("not rejected").select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Add row: a non-null number that no other row has, in the order of ids, null ids last.

    Ids serve as they are if they are all different. Otherwise rows with one id follow in the order
    of their text's hash.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    placed = docs.withColumn("text_hash", F.xxhash64("text")).withColumn("place", F.monotonically_increasing_id())
    ordered = placed.orderBy(F.asc_nulls_last("doc_id"), "text_hash", "place").drop("text_hash", "place")
    return reliable_checkpoint(ordered.withColumn("row", F.monotonically_increasing_id()))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, also if ids repeat or are null."""
    rows = numbered(docs)
    leads = simhash.near_duplicate_groups(rows, "row").where("row = component_id").select("row")
    return rows.join(leads, "row", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents; all others stay as they are."""
    return decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark")).where("not contaminated").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask_personal_data(pii.find_personal_data(docs, pii.train(docs))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece ids, and whether they decode to the same text."""
    coded = sentencepiece_sampling.encode(docs.select("doc_id", "text", "lang", "source"), pieces_path())
    return coded.withColumn("lossless", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("text", "decoded")


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a tables folder.

    Stages that an earlier run has finished in ``folder`` are read instead of done again; without
    one, the run gets a new folder. A broken-off attempt at a stage is left where it is.
    """
    docs = table(spark, sf_dir, "documents")
    folder = folder or work_dir(spark, "corpus-pipeline")
    for i, (name, stage) in enumerate(STAGES):
        attempts = child_dirs(spark, f"{folder}/{i}-{name}")
        path = next((a for a in attempts if path_exists(spark, f"{a}/_SUCCESS")), None)
        if path is None:
            path = f"{folder}/{i}-{name}/{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
