"""Jobs that try every value of a feature as a threshold: drift of distributions, and rule suggestions.

Both need to know how many flows lie at or below each value. Values are counted first, then cut
into sorted ranges of about equal size, so that no task ever holds all values of one feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, FEATURES
from flowscope.functions.labels import label_family
from flowscope.functions.numeric import finite
from flowscope.operators.flows import distinct_flows
from flowscope.plans.sizing import broadcast_if_small
from flowscope.session import reliable_checkpoint


def _unpivot(flows: DataFrame, keep: list[str]) -> DataFrame:
    """(kept columns, feature, v) with v null where the feature is missing."""
    return flows.select(*keep, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), finite(F.col(f).cast("double")).alias("v")) for f in FEATURES])))


def running_counts(counts: DataFrame, group: list[str], value: str, of: list[str], max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add up_to_<c>, the sum of c over a group's values up to this one, and all_<c>, over all of them.

    ``counts`` has one row per group and value. Groups have no nulls; a null value comes first.
    """
    ranges = reliable_checkpoint(counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy(*group, "_range").agg(*[F.sum(c).alias(c) for c in of])
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*group, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_start_{c}") for c in of],
                         *[F.sum(c).over(whole).alias(f"all_{c}") for c in of])
    within = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.select("*", *[F.sum(c).over(within).alias(f"_within_{c}") for c in of])
    return placed.join(broadcast_if_small(starts, max_broadcast_rows), [*group, "_range"]).select(
        *counts.columns, *[(F.col(f"_start_{c}") + F.col(f"_within_{c}")).alias(f"up_to_{c}") for c in of], *[f"all_{c}" for c in of])


def feature_drift(flow_log: DataFrame, new_day: int | None = None, limit: float = 0.1) -> DataFrame:
    """Per sensor and feature, how far the newest day's values lie from those of the days before.

    ``new_day`` counts days since 1970 in UTC; by default it is the last one with flows. The
    distance is the largest gap between the two cumulative distributions.
    """
    day = F.floor(F.unix_seconds("ts") / 86_400)
    if new_day is None:
        new_day = flow_log.agg(F.max(day)).first()[0]
    flows = distinct_flows(flow_log.select("flow_id", "sensor", "ts", *FEATURES)).withColumn("new", day == F.lit(new_day)).where(day <= F.lit(new_day))
    new, known = F.col("new"), F.col("v").isNotNull()
    parts = {"base": ~new & known, "fresh": new & known, "base_null": ~new & ~known, "fresh_null": new & ~known}
    values = _unpivot(flows, ["sensor", "new"]).groupBy("sensor", "feature", "v").agg(*[F.count_if(x).alias(c) for c, x in parts.items()])
    running = running_counts(values, ["sensor", "feature"], "v", list(parts))
    gap = F.abs(F.try_divide("up_to_base", "all_base") - F.try_divide("up_to_fresh", "all_fresh"))
    found = running.groupBy("sensor", "feature", *[f"all_{c}" for c in parts]).agg(F.max(F.when(known, gap)).alias("distance"))
    shares = found.select(
        "sensor", "feature", (F.col("all_base") + F.col("all_base_null")).alias("base_flows"), (F.col("all_fresh") + F.col("all_fresh_null")).alias("new_flows"),
        "all_base_null", "all_fresh_null", "distance").where("base_flows > 0 and new_flows > 0").select(
        "sensor", "feature", "base_flows", "new_flows", (F.col("all_base_null") / F.col("base_flows")).alias("base_missing"),
        (F.col("all_fresh_null") / F.col("new_flows")).alias("new_missing"), "distance")
    moved = F.greatest(F.coalesce("distance", F.lit(0.0)), F.abs(F.col("base_missing") - F.col("new_missing")))
    return shares.withColumn("drifted", moved >= limit - 1e-9)


def _candidate(op: str, matches: Column, hits: Column, flows: int) -> Column:
    """A rule that orders by f1, then by fewer matches, then >= before <=."""
    return F.struct((2 * hits / (matches + flows)).alias("f1"), (-matches).alias("fewer"), F.lit(op == ">=").alias("from"),
                    F.lit(op).alias("op"), F.col("v").alias("value"), matches.alias("matches"), hits.alias("hits"))


def rule_suggestions(flow_log: DataFrame) -> DataFrame:
    """For every attack family and feature, the threshold that tells the family apart best (highest f1)."""
    flows = distinct_flows(flow_log.where("raw_label is not null").select("flow_id", "raw_label", *FEATURES)).withColumn("family", label_family("raw_label"))
    sizes = {r.family: r["count"] for r in flows.groupBy("family").count().collect()}
    families = sorted(sizes)
    values = _unpivot(flows, ["family"]).where("v is not null").groupBy("feature", "v").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("family") == f).alias(f) for f in families])
    running = running_counts(values, ["feature"], "v", ["n", *families])

    def at_least(c: str) -> Column:
        return F.col(f"all_{c}") - F.col(f"up_to_{c}") + F.col(c)
    attacks = [f for f in families if f != BENIGN]
    best = [F.max(F.when(F.col(f"all_{f}") > 0, F.array_max(F.array(
        _candidate(">=", at_least("n"), at_least(f), sizes[f]), _candidate("<=", F.col("up_to_n"), F.col(f"up_to_{f}"), sizes[f]))))).alias(f) for f in attacks]
    if not attacks:
        best = [F.max(F.when(F.lit(False), _candidate(">=", F.col("n"), F.col("n"), 1))).alias(BENIGN)]
    rules = running.groupBy("feature").agg(*best)
    long = rules.select("feature", F.inline(F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).alias("r")) for f in attacks or [BENIGN]]))).where("r is not null")
    size = F.element_at(F.create_map(*[F.lit(x) for f in attacks or [BENIGN] for x in (f, sizes.get(f, 0))]), F.col("family"))
    place = F.row_number().over(Window.partitionBy("family").orderBy(F.desc("r.f1"), "feature"))  # one row for each feature
    return long.select("family", "feature", "r.op", "r.value", "r.matches", "r.hits", (F.col("r.hits") / F.col("r.matches")).alias("precision"),
                       (F.col("r.hits") / size).alias("recall"), "r.f1", place.cast("int").alias("position"))
