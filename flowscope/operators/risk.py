"""Model risk: per-flow uncertainty from probability arrays and its roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.numeric import round_half_up
from flowscope.functions.severity import severity_rank
from flowscope.operators.quantiles import exact_quantiles
from flowscope.operators.flows import copies_once
from flowscope.session import reliable_checkpoint

LOW_CONFIDENCE, HIGH_ENTROPY, NEAR_TIE = 0.65, 0.45, 0.20


def uncertainty_columns(probs: str = "probabilities", conf: str = "confidence") -> dict[str, F.Column]:
    """Unrounded entropy, margin and review reason from a probability array.

    Entropy keeps the positive finite values, renormalises them and divides by
    ln(m) for m positive values (0 when m <= 1). Margin is the largest finite
    value minus the second (the only value if one, 0 if none).
    """
    vals = F.filter(F.coalesce(F.col(probs), F.array().cast("array<double>")),
                    lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    pos = F.filter(vals, lambda x: x > 0)
    m = F.size(pos)
    total = F.aggregate(pos, F.lit(0.0), lambda acc, x: acc + x)
    plogp = F.aggregate(pos, F.lit(0.0), lambda acc, x: acc + (x / total) * F.log(x / total))
    entropy = F.when(m <= 1, F.lit(0.0)).otherwise(-plogp / F.log(m.cast("double")))
    ordered = F.sort_array(vals, asc=False)
    n = F.size(vals)
    margin = F.when(n == 0, F.lit(0.0)).when(n == 1, F.element_at(ordered, 1)).otherwise(
        F.element_at(ordered, 1) - F.element_at(ordered, 2))
    c = F.col(conf)
    reason = F.concat_ws(
        ", ",
        F.when(c < LOW_CONFIDENCE, F.lit("low confidence")),
        F.when(entropy > HIGH_ENTROPY, F.lit("high entropy")),
        F.when(margin < NEAR_TIE, F.lit("near class tie")),
    )
    return {"entropy": entropy, "margin": margin, "review_reason": F.when(reason == "", "clear").otherwise(reason)}


def flow_uncertainty(run_scores: DataFrame, rounded: bool = True) -> DataFrame:
    u = uncertainty_columns()
    df = run_scores.select("flow_id", "predicted_class", "confidence", u["entropy"].alias("entropy"),
                           u["margin"].alias("margin"), u["review_reason"].alias("review_reason"))
    if not rounded:
        return df
    return df.select("flow_id", "predicted_class", round_half_up("confidence", 4).alias("confidence"),
                     round_half_up("entropy", 4).alias("entropy"), round_half_up("margin", 4).alias("margin"),
                     "review_reason")


def model_risk_summary(scores: DataFrame, low_confidence_limit: int = 50) -> DataFrame:
    """One row per run: confidence median and 10th percentile, flag counts, review rate, status."""
    distinct = copies_once(scores.select("run_id", "flow_id", "confidence", "probabilities"), ["run_id", "flow_id"])
    u = uncertainty_columns()
    flagged = distinct.select("run_id", "confidence", u["entropy"].alias("e"), u["margin"].alias("m"))
    counts = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("confidence") < LOW_CONFIDENCE).alias("low_confidence"),
        F.count_if(F.col("e") > HIGH_ENTROPY).alias("high_entropy"),
        F.count_if(F.col("m") < NEAR_TIE).alias("near_tie"),
        F.count_if((F.col("confidence") < LOW_CONFIDENCE) | (F.col("e") > HIGH_ENTROPY) | (F.col("m") < NEAR_TIE)).alias("any"),
    )
    q = exact_quantiles(distinct, ["run_id"], "confidence", {"p50": 0.5, "p10": 0.1}).drop("n")
    rate = round_half_up(F.col("any") / F.col("flows"), 4)
    raw_rate = F.col("any") / F.col("flows")
    status = F.when((raw_rate >= 0.25) | (F.col("low_confidence") >= low_confidence_limit), "ANALYST REVIEW").when(
        raw_rate >= 0.08, "WATCH").otherwise("STABLE")
    return counts.join(q, "run_id", "left").select(
        "run_id", F.col("flows").cast("bigint"),
        round_half_up("p50", 4).alias("median_confidence"), round_half_up("p10", 4).alias("p10_confidence"),
        F.col("low_confidence").cast("bigint"), F.col("high_entropy").cast("bigint"), F.col("near_tie").cast("bigint"),
        rate.alias("review_rate"), status.alias("status"),
    )


def approx_confidence_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """q10, q50, q90 per run and class with Spark's mergeable quantile sketch.

    ``percentile_approx`` with accuracy A has a rank error of at most 1/A of the
    group's rows; the default 10,000 keeps it well inside 1%.
    """
    s = copies_once(scores.select("run_id", "flow_id", "predicted_class", "confidence"), ["run_id", "flow_id"])
    agg = s.groupBy("run_id", "predicted_class").agg(
        F.count(F.lit(1)).alias("flows"),
        F.percentile_approx("confidence", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("run_id", "predicted_class", F.col("flows").cast("bigint"),
                      F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))


def class_risk(uncertainty: DataFrame) -> DataFrame:
    """Per predicted class over the 4-place values: flows, confidence and entropy figures, candidates.

    4-place values have at most 10,001 distinct values, so Spark's exact
    percentile (a count per distinct value) stays bounded.
    """
    agg = uncertainty.groupBy("predicted_class").agg(
        F.count(F.lit(1)).alias("flows"),
        F.percentile("confidence", F.lit(0.5)).alias("mc"),
        F.percentile("confidence", F.lit(0.1)).alias("pc"),
        F.percentile("entropy", F.lit(0.5)).alias("me"),
        F.count_if(F.col("review_reason") != "clear").alias("review_candidates"),
    )
    return agg.select(
        "predicted_class", F.col("flows").cast("bigint"),
        round_half_up("mc", 3).alias("median_confidence"), round_half_up("pc", 3).alias("p10_confidence"),
        round_half_up("me", 3).alias("median_entropy"), F.col("review_candidates").cast("bigint"),
    )


def order_class_risk(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("review_candidates"), F.desc("flows"), "predicted_class")


def review_queue(uncertainty: DataFrame, severities: DataFrame, limit: int = 50) -> DataFrame:
    """Flagged flows ranked by (1 - confidence) + entropy + (1 - margin) + 0.15 * severity rank."""
    flagged = uncertainty.filter(F.col("review_reason") != "clear").join(severities, "flow_id", "left")
    sev = F.coalesce(F.col("severity"), F.lit("Informational"))
    risk = (1 - F.col("confidence")) + F.col("entropy") + (1 - F.col("margin")) + 0.15 * F.coalesce(severity_rank(sev), F.lit(0))
    scored = flagged.select("flow_id", "predicted_class", sev.alias("severity"), "confidence", "entropy", "margin",
                            risk.alias("risk"), "review_reason")
    order = [F.desc("risk"), F.asc("flow_id")]
    top = scored.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "flow_id",
                      "predicted_class", "severity", "confidence", "entropy", "margin", "risk", "review_reason")


def run_drift(base: DataFrame, new: DataFrame, share_limit: float = 0.05, confidence_limit: float = 0.10) -> DataFrame:
    """Shift of class mix and median confidence between two runs, over the flows that both scored.

    One row per class that either run names, and one with class ALL. A shift of at least its
    limit counts as drift; ALL has also drifted if any class has. Without common flows, no rows.
    """
    near = 1e-9  # shifts are differences of doubles: one that equals the limit must not miss it
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("flow_id", F.struct("predicted_class", "confidence").alias(name))
    pairs = reliable_checkpoint(side(base, "base").join(side(new, "new"), "flow_id"))
    b, n = F.col("base.predicted_class"), F.col("new.predicted_class")

    mix = pairs.groupBy(b.alias("b"), n.alias("n")).agg(F.count(F.lit(1)).alias("c"))
    none, c = F.lit(0).cast("bigint"), F.col("c")
    def row(cls: F.Column, in_base: F.Column, in_new: F.Column, kept: F.Column) -> F.Column:
        return F.struct(cls.alias("class"), in_base.alias("base_flows"), in_new.alias("new_flows"), kept.alias("kept"))
    same = F.when(F.col("b") == F.col("n"), c).otherwise(none)
    counts = mix.select(F.inline(F.array(row(F.col("b"), c, none, same), row(F.col("n"), none, c, none),
                                         row(F.lit("ALL"), c, c, same)))).groupBy("class").agg(
        *[F.sum(x).alias(x) for x in ["base_flows", "new_flows", "kept"]])

    def medians(name: str) -> DataFrame:
        values = pairs.select(F.explode(F.array(F.col(f"{name}.predicted_class"), F.lit("ALL"))).alias("class"),
                              F.col(f"{name}.confidence").alias("confidence"))
        return exact_quantiles(values, ["class"], "confidence", {f"{name}_confidence": 0.5}).drop("n")
    shifts = counts.join(medians("base"), "class", "left").join(medians("new"), "class", "left")
    every = Window.partitionBy(F.lit(1))  # one row per class
    shifts = shifts.withColumn("share_shift", (F.col("new_flows") - F.col("base_flows")) / F.max("base_flows").over(every)) \
        .withColumn("confidence_shift", F.col("new_confidence") - F.col("base_confidence"))
    own = (F.abs("share_shift") >= share_limit - near) | F.coalesce(
        F.abs("confidence_shift") >= confidence_limit - near, F.lit(False))
    shifts = shifts.withColumn("own", own).withColumn("any", F.max("own").over(every))
    return shifts.select("class", "base_flows", "new_flows", "kept", "share_shift", "base_confidence", "new_confidence",
                         "confidence_shift", F.when(F.col("class") == "ALL", F.col("any")).otherwise(F.col("own")).alias("drifted"))
