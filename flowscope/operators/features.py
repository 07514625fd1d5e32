"""Feature statistics for training: medians, scaling, class weights, category codes and
the seeded stratified split."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import CONNECTION_CATEGORICAL, FEATURES
from flowscope.functions.labels import label_family
from flowscope.operators.flows import clean_features
from flowscope.operators.quantiles import exact_quantiles
from flowscope.operators.sampling import cutoffs, hash_key
from flowscope.operators.flows import copies_once


def labelled_flows(flow_log: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Distinct labelled flows with their family and cleaned features (NaN and infinities null)."""
    feats = features or FEATURES
    rows = copies_once(flow_log.select("flow_id", "raw_label", *feats), ["flow_id"]).filter(
        F.col("raw_label").isNotNull())
    return clean_features(rows.select("flow_id", label_family("raw_label").alias("family"), *feats), feats)


def long_features(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, v) rows: one per row and feature."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features
    ])))


def _feature_list(df: DataFrame, features: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, _pos int")


def feature_medians(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Exact median per feature over non-missing values, with non-missing and missing counts."""
    feats = features or FEATURES
    long = long_features(df, feats)
    counts = long.groupBy("feature").agg(F.count("v").alias("non_missing"), F.count(F.lit(1)).alias("rows"))
    med = exact_quantiles(long, ["feature"], "v", {"median": 0.5}).drop("n")
    return (
        _feature_list(df, feats).join(counts, "feature", "left").join(med, "feature", "left")
        .select("feature", "_pos", F.coalesce("non_missing", F.lit(0)).cast("bigint").alias("non_missing"),
                (F.coalesce("rows", F.lit(0)) - F.coalesce("non_missing", F.lit(0))).cast("bigint").alias("missing"),
                F.col("median").cast("double"))
        .orderBy("_pos").drop("_pos")
    )


def approx_feature_medians(df: DataFrame, features: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Median per feature from Spark's mergeable quantile sketch (rank error at most 1/accuracy)."""
    feats = features or FEATURES
    long = long_features(df, feats)
    agg = long.groupBy("feature").agg(
        F.count("v").cast("bigint").alias("non_missing"),
        (F.count(F.lit(1)) - F.count("v")).cast("bigint").alias("missing"),
        F.percentile_approx("v", 0.5, accuracy).alias("median"),
    )
    return _feature_list(df, feats).join(agg, "feature", "left").orderBy("_pos").select(
        "feature", "non_missing", "missing", "median")


def scaling_stats(df: DataFrame, medians: dict[str, float | None], features: list[str]) -> dict[str, tuple]:
    """Mean and population stddev of median-filled features, in one aggregate pass."""
    aggs = []
    for i, f in enumerate(features):
        med = medians.get(f)
        filled = F.coalesce(F.col(f), F.lit(med)) if med is not None else F.col(f)
        aggs += [F.avg(filled).alias(f"m{i}"), F.stddev_pop(filled).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {f: (row[f"m{i}"], row[f"s{i}"]) for i, f in enumerate(features)}


def feature_scaling(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Median, mean, population stddev and scale (1 when the spread is 0) per feature."""
    feats = features or FEATURES
    medians = {r["feature"]: r["median"] for r in feature_medians(df, feats).collect()}
    stats = scaling_stats(df, medians, feats)
    spark = df.sparkSession
    rows = []
    for f in feats:
        mean, std = stats[f]
        scale = 1.0 if std is None or std == 0 else std
        rows.append((f, medians[f], mean, std, scale))
    return spark.createDataFrame(rows, "feature string, median double, mean double, std_pop double, scale double")


def class_weights(labelled: DataFrame, label: str = "family") -> DataFrame:
    """Balanced weights n / (k * rows) per class present."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    n, k = F.sum("rows").over(whole), F.count(F.lit(1)).over(whole)
    return counts.select(F.col(label).alias("family"), F.col("rows").cast("bigint"),
                         (n / (k * F.col("rows"))).alias("weight"))


def test_quotas(counts: dict[str, int], test_share: float) -> dict[str, int]:
    """Per-class test counts summing to ceil(share * n), each within 1 of share * n_class.

    Floors first, then the remainder one each to the largest fractional parts
    (ties by class name). Exact rational arithmetic avoids float drift.
    """
    share = Fraction(str(test_share))
    total = math.ceil(share * sum(counts.values()))
    exact = {k: share * v for k, v in counts.items()}
    quotas = {k: math.floor(e) for k, e in exact.items()}
    rest = total - sum(quotas.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), k))[:rest]:
        quotas[k] += 1
    return quotas


def stratified_split(labelled: DataFrame, seed: int = 42, test_share: float = 0.2, label: str = "family") -> DataFrame:
    """Add ``side`` ('train' or 'test'): each class's first quota rows in seeded hash order go to test.

    Class counts are class-sized, so the quotas are fixed on the driver. Every row is compared with
    its class's cut-off; only the rows around it are ranked, and none is shuffled.
    """
    spark = labelled.sparkSession
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = spark.createDataFrame(list(test_quotas(counts, test_share).items()), f"{label} string, quota long")
    keyed = labelled.withColumn("_key", hash_key(seed))
    in_test = F.struct("_key", "flow_id") <= F.col("last")
    return keyed.join(cutoffs(keyed, [label], quotas), label, "left").select(*labelled.columns, F.when(in_test, "test").otherwise("train").alias("side"))


def category_index(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Ordinal codes per categorical column from the train split's sorted distinct values (unseen: 0)."""
    cols = columns or CONNECTION_CATEGORICAL
    long = records.select("split", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ]))).filter(F.col("value").isNotNull())
    per = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("split") == "train").alias("train_rows"))
    trained = per.filter(F.col("train_rows") > 0).select(
        "column_name", "value",
        (F.dense_rank().over(Window.partitionBy("column_name").orderBy("value")) - 1).alias("code"))
    return per.join(trained, ["column_name", "value"], "left").select(
        "column_name", "value", (F.col("train_rows") > 0).alias("in_train"),
        F.coalesce("code", F.lit(0)).cast("int").alias("code"), F.col("rows").cast("bigint"))
