"""Sampling jobs over the landed flows: head, uniform, balanced, per-file bundle and scenario mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, DEFAULT_RUN
from flowscope.functions.labels import label_family
from flowscope.operators import sampling
from flowscope.operators.flows import run_scores
from flowscope.session import reliable_checkpoint, table
from flowscope.operators.flows import copies_once


def _distinct_flows(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return copies_once(table(spark, tables_dir, "flow_log").select("flow_id", *cols), ["flow_id"])


def _labelled(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    flows = _distinct_flows(spark, tables_dir, "raw_label", *cols).filter(F.col("raw_label").isNotNull())
    return flows.select("flow_id", *cols, label_family("raw_label").alias("family"))


def head_sample(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """First n distinct flows by arrival (received_at, then flow_id); a top-k, not a full sort."""
    order = [F.asc("received_at"), F.asc("flow_id")]
    top = _distinct_flows(spark, tables_dir, "received_at").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "flow_id", "received_at")


def uniform_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sampling.uniform_sample(_distinct_flows(spark, tables_dir), n, seed).select("flow_id")


def balanced_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42,
                    cap: int | None = None) -> DataFrame:
    return sampling.balanced_sample(_labelled(spark, tables_dir), n, seed, cap).select("flow_id", "family")


def bundle_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A balanced share of m = max(50, ceil(n / files)) rows per file, then the union rebalanced to n."""
    flows = _distinct_flows(spark, tables_dir, "source_file", "raw_label")
    files = flows.select("source_file").distinct().count()
    labelled = flows.filter(F.col("raw_label").isNotNull()).select(
        "flow_id", "source_file", label_family("raw_label").alias("family"))
    if files <= 1:
        return sampling.balanced_sample(labelled, n, seed).select("flow_id", "source_file", "family")
    m = max(50, -(-n // files))
    # The per-file sample is written to the shared checkpoint folder: it cuts the
    # lineage between the two balancing passes and survives executor loss.
    per_file = reliable_checkpoint(sampling.balanced_sample(labelled, m, seed, stratum="source_file"))
    return sampling.balanced_sample(per_file, n, seed, uncapped=True).select("flow_id", "source_file", "family")


def scenario_sample(spark: SparkSession, tables_dir: str, n: int = 1000, preset: str = "Mixed",
                    seed: int = 42) -> DataFrame:
    return sampling.scenario_sample(_labelled(spark, tables_dir), n, preset, seed).select("flow_id", "family")


def scenario_analysis(spark: SparkSession, tables_dir: str, n: int = 1000, preset: str = "Mixed", seed: int = 42,
                      run_id: str = DEFAULT_RUN) -> DataFrame:
    """Detection per family of a scenario sample, from the run's stored scores."""
    sample = scenario_sample(spark, tables_dir, n, preset, seed)
    scores = run_scores(table(spark, tables_dir, "detector_scores"), run_id).select("flow_id", "predicted_class")
    joined = sample.join(scores, "flow_id", "left")
    scored = F.col("predicted_class").isNotNull()
    return joined.groupBy("family").agg(
        F.count(F.lit(1)).cast("bigint").alias("sampled"),
        F.count_if(scored).cast("bigint").alias("scored"),
        F.count_if(scored & (F.col("predicted_class") != F.lit(BENIGN))).cast("bigint").alias("detected"),
        F.count_if(scored & (F.col("predicted_class") == F.col("family"))).cast("bigint").alias("correct"),
    )


# Reference SQL (DuckDB, tables as views) stating what some of these jobs return.

HEAD_SAMPLE_SQL = """
WITH f AS (SELECT DISTINCT ON (flow_id) flow_id, received_at FROM flow_log)
SELECT row_number() OVER (ORDER BY received_at, flow_id)::INT AS position, flow_id, received_at FROM f
ORDER BY position LIMIT 1000
"""
