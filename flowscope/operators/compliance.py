"""Control coverage: which security controls a run's detections evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN
from flowscope.functions.numeric import round_half_up


def detected_classes(run_scores: DataFrame, include_benign: bool = False) -> DataFrame:
    classes = run_scores.select(F.col("predicted_class").alias("cls")).distinct()
    return classes if include_benign else classes.filter(F.col("cls") != F.lit(BENIGN))


def control_coverage(catalog: DataFrame, run_scores: DataFrame, framework: str | None = None,
                     include_benign: bool = False) -> DataFrame:
    """Per control: applicable and detected classes, coverage percent, status and evidence.

    Detected classes number at most eight, so that side is broadcast.
    """
    if framework is not None:
        known = {r[0] for r in catalog.select("framework").distinct().collect()}
        if framework not in known:
            raise ValueError(f"unknown framework {framework!r}; known: {sorted(known)}")
        catalog = catalog.filter(F.col("framework") == F.lit(framework))
    pairs = catalog.select("control_id", "framework", F.explode(F.array_distinct("classes")).alias("cls"))
    det = detected_classes(run_scores, include_benign).withColumn("hit", F.lit(True))
    joined = pairs.join(F.broadcast(det), "cls", "left")
    per = joined.groupBy("control_id", "framework").agg(
        F.count(F.lit(1)).alias("applicable_classes"),
        F.count_if(F.col("hit")).alias("detected_classes"),
        F.array_sort(F.collect_list(F.when(F.col("hit"), F.col("cls")))).alias("evidence"),
    )
    # Controls with an empty class list have no exploded rows; keep them with zero counts.
    out = catalog.select("control_id", "framework").join(per, ["control_id", "framework"], "left")
    app = F.coalesce("applicable_classes", F.lit(0))
    det_n = F.coalesce("detected_classes", F.lit(0))
    return out.select(
        "control_id", "framework",
        app.cast("int").alias("applicable_classes"),
        det_n.cast("int").alias("detected_classes"),
        round_half_up(100.0 * det_n / F.greatest(app, F.lit(1)), 1).alias("coverage_pct"),
        F.when(det_n > 0, "Active").otherwise("Not exercised").alias("status"),
        F.coalesce("evidence", F.array().cast("array<string>")).alias("evidence"),
    )


def compliance_posture(coverage: DataFrame) -> DataFrame:
    per = coverage.groupBy("framework").agg(
        F.avg("coverage_pct").alias("mean"),
        F.count_if(F.col("status") == "Active").alias("active_controls"),
        F.count(F.lit(1)).alias("total_controls"),
    )
    m = F.col("mean")
    rating = F.when(m >= 75, "Strong").when(m >= 50, "Moderate").when(m >= 25, "Limited").otherwise("Insufficient")
    return per.select(
        "framework", round_half_up(m, 1).alias("avg_coverage"),
        F.col("active_controls").cast("int"), F.col("total_controls").cast("int"), rating.alias("rating"),
    )
