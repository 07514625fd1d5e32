"""Flow tables: de-duplication, feature cleaning and the scored-flow view of a run.

A scored flow is one row per flow_id of a scoring run, carrying the detector's
class, confidence and probabilities beside the cleaned features of the captured
flow. Every per-flow rule, enrichment and roll-up starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.catalog import DEFAULT_RUN, FEATURES
from flowscope.functions.numeric import finite

FLOW_CONTEXT = ["sensor", "source_file", "ts", "received_at", "src_addr", "src_port", "dst_addr", "protocol"]


def copies_once(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop repeated rows of a table whose rows sharing ``keys`` are exact copies.

    Any copy serves, so each column is taken from one of them. Unlike ``distinct``, this lets
    Spark drop the columns that a job doesn't use before the shuffle. The result stays
    partitioned by the key, so a following join or aggregate on it reuses that partitioning.
    """
    others = [F.first(c).alias(c) for c in df.columns if c not in keys]
    return df.repartition(*keys).groupBy(*keys).agg(*others).select(*df.columns) if others else df.distinct()


def distinct_flows(flow_log: DataFrame) -> DataFrame:
    """One row per flow_id. Rows sharing a flow_id are exact copies, so any copy serves."""
    return copies_once(flow_log, ["flow_id"])


def clean_features(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Replace NaN and infinities by null in the feature columns, in one projection."""
    feats = set(features or FEATURES)
    return df.select(*[finite(c).alias(c) if c in feats else F.col(c) for c in df.columns])


def run_scores(detector_scores: DataFrame, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Distinct scores of one run (retried batches repeat rows exactly)."""
    return (
        detector_scores.filter(F.col("run_id") == F.lit(run_id))
        .select("flow_id", "predicted_class", "confidence", "probabilities", "model_name", "scored_at")
        .transform(lambda df: copies_once(df, ["flow_id"]))
    )


def scored_flows(
    detector_scores: DataFrame,
    flow_log: DataFrame,
    run_id: str = DEFAULT_RUN,
    context: bool = True,
) -> DataFrame:
    """One row per scored flow of a run with cleaned features (null when the flow is unknown).

    Both sides are de-duplicated on flow_id and joined on it, so the join reuses
    the partitioning of the two de-duplications instead of shuffling again.
    """
    scores = run_scores(detector_scores, run_id)
    keep = ["flow_id", *FEATURES, "raw_label"] + (FLOW_CONTEXT if context else [])
    flows = clean_features(distinct_flows(flow_log.select(*keep)))
    return scores.join(flows, "flow_id", "left")
