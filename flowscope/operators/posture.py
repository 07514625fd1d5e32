"""Threat posture roll-ups over enriched flows.

Every roll-up is a grouped aggregate with map-side partial aggregation; ranks
and shares are computed on the aggregated rows (bounded by the number of
classes, services, countries or bins), never over flow-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import ATTACK_CLASSES, BENIGN, CLASS_RESPONSE
from flowscope.functions.numeric import ratio_or_zero, round_half_up
from flowscope.functions.severity import defcon_level, severity_of_rank, severity_rank, threat_raw, threat_score
from flowscope.operators.enrich import class_context, stage_number
from flowscope.plans.sizing import attach_row
from flowscope.session import reliable_checkpoint
from flowscope.operators.flows import copies_once

def is_attack() -> F.Column:
    """True for flows whose predicted class is not BENIGN."""
    return F.col("predicted_class") != F.lit(BENIGN)


def attacks(enriched: DataFrame) -> DataFrame:
    return enriched.filter(is_attack())


def utc_date(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))


def batch_summary(enriched: DataFrame) -> DataFrame:
    """One row: flows, attacks, attack ratio, highest advisory severity, advisories fired."""
    agg = enriched.agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(is_attack()).alias("attacks"),
        F.max(severity_rank("severity")).alias("max_rank"),
        F.sum(F.size("advisories")).alias("advisories_fired"),
    )
    return agg.select(
        F.col("flows").cast("bigint"),
        F.col("attacks").cast("bigint"),
        ratio_or_zero(F.col("attacks"), F.col("flows")).alias("attack_ratio"),
        F.coalesce(severity_of_rank(F.col("max_rank")), F.lit("Informational")).alias("max_severity"),
        F.coalesce("advisories_fired", F.lit(0)).cast("bigint").alias("advisories_fired"),
    )


def class_distribution(scores: DataFrame) -> DataFrame:
    """Count and share of flows per predicted class, per run (distinct run and flow)."""
    counts = (
        copies_once(scores.select("run_id", "flow_id", "predicted_class"), ["run_id", "flow_id"])
        .groupBy("run_id", "predicted_class")
        .agg(F.count(F.lit(1)).alias("flows"))
    )
    run_total = F.sum("flows").over(Window.partitionBy("run_id"))
    return counts.select("run_id", "predicted_class", "flows", (F.col("flows") / run_total).alias("share"))


def severity_counts(enriched: DataFrame, include_info: bool = False) -> DataFrame:
    sev = F.coalesce(F.col("severity"), F.lit("Informational"))
    df = enriched.select(sev.alias("severity"))
    if not include_info:
        df = df.filter(F.col("severity") != "Informational")
    return df.groupBy("severity").agg(F.count(F.lit(1)).alias("flows"))


def _severity_count_columns() -> list:
    return [F.count_if(F.col("severity") == s).alias(s.lower()) for s in ["Critical", "High", "Medium", "Low"]]


def threat_score_table(enriched: DataFrame, total: int | None = None) -> DataFrame:
    """One row: severity counts, the denominator, 0-100 score and DEFCON level.

    The denominator is all scored flows unless ``total`` is given; a zero or
    missing total falls back to the sum of the non-informational counts (at least 1).
    """
    agg = enriched.agg(*_severity_count_columns(), F.count(F.lit(1)).alias("flows"))
    counted = F.col("critical") + F.col("high") + F.col("medium") + F.col("low")
    if total is not None and total > 0:
        denom = F.lit(total).cast("bigint")
    else:
        fallback = F.greatest(counted, F.lit(1))
        denom = F.when(F.col("flows") > 0, F.col("flows")).otherwise(fallback) if total is None else fallback
    raw = threat_raw(F.col("critical"), F.col("high"), F.col("medium"), F.col("low"), denom)
    raw = F.when(counted > 0, raw).otherwise(F.lit(0.0))
    return agg.select(
        *[F.col(c).cast("bigint") for c in ["critical", "high", "medium", "low"]],
        denom.cast("bigint").alias("total"),
        threat_score(raw).alias("score"),
        defcon_level(raw).alias("level"),
    )


def sensor_daily_posture(enriched: DataFrame) -> DataFrame:
    """Per sensor and UTC day of ts: flows, attacks, severity mix, threat score, DEFCON level."""
    grouped = (
        enriched.filter(F.col("sensor").isNotNull() & F.col("ts").isNotNull())
        .withColumn("day", utc_date(F.col("ts")))
        .groupBy("sensor", "day")
        .agg(F.count(F.lit(1)).alias("flows"), F.count_if(is_attack()).alias("attacks"), *_severity_count_columns())
    )
    raw = threat_raw(F.col("critical"), F.col("high"), F.col("medium"), F.col("low"), F.col("flows"))
    return grouped.select(
        "sensor", "day",
        *[F.col(c).cast("bigint") for c in ["flows", "attacks", "critical", "high", "medium", "low"]],
        threat_score(raw).alias("score"),
        defcon_level(raw).alias("level"),
    )


def technique_inventory(enriched: DataFrame) -> DataFrame:
    counts = attacks(enriched).groupBy("predicted_class").agg(F.count(F.lit(1)).alias("hits"))
    rank = F.row_number().over(Window.orderBy(F.desc("hits"), F.asc("predicted_class")))
    cls = F.col("predicted_class")
    return counts.select(
        rank.cast("int").alias("rank"),
        class_context(cls, "mitre_id").alias("mitre_id"),
        class_context(cls, "mitre_technique").alias("mitre_technique"),
        class_context(cls, "tactic").alias("tactic"),
        "predicted_class",
        F.col("hits").cast("bigint"),
    )


def tactic_class_matrix(enriched: DataFrame) -> DataFrame:
    """Tactic by attack class counts, zero-filled; the pivot values are fixed so no extra job runs."""
    pivot = (
        attacks(enriched).groupBy("tactic").pivot("predicted_class", ATTACK_CLASSES)
        .agg(F.count(F.lit(1)))
        .fillna(0, subset=ATTACK_CLASSES)
    )
    total = sum((F.col(c) for c in ATTACK_CLASSES[1:]), F.col(ATTACK_CLASSES[0]))
    return pivot.select("tactic", *[F.col(c).cast("bigint") for c in ATTACK_CLASSES], total.cast("bigint").alias("total"))


def kill_chain_funnel(enriched: DataFrame) -> DataFrame:
    counts = (
        attacks(enriched).groupBy("kill_chain_stage").agg(F.count(F.lit(1)).alias("attacks"))
        .select(stage_number(F.col("kill_chain_stage")).cast("int").alias("stage_number"),
                F.col("kill_chain_stage").alias("stage"), F.col("attacks").cast("bigint"))
        .filter(F.col("stage_number").isNotNull())
    )
    whole = Window.partitionBy()
    early = F.sum(F.when(F.col("stage_number") <= 3, F.col("attacks")).otherwise(0)).over(whole)
    late = F.sum(F.when(F.col("stage_number") >= 4, F.col("attacks")).otherwise(0)).over(whole)
    verdict = F.when(late > 2 * early, "late").when(early > 2 * late, "early").otherwise("mixed")
    return counts.select("stage_number", "stage", "attacks", verdict.alias("verdict"))


def origin_rollup(enriched: DataFrame) -> DataFrame:
    loc = F.struct("iso", "lat", "lon")
    grouped = attacks(enriched).groupBy("country").agg(
        F.count(F.lit(1)).alias("attacks"),
        F.count_distinct(F.to_json(loc)).alias("locs"),
        F.first(loc, ignorenulls=False).alias("loc"),
    )
    # to_json of an all-null location is "{}", so an all-null location counts as a
    # value of its own and one distinct text means one shared location.
    same = F.col("locs") == 1
    rank = F.row_number().over(Window.orderBy(F.desc("attacks"), F.asc("country")))
    return grouped.select(
        "country",
        F.when(same, F.col("loc.iso")).alias("iso"),
        F.when(same, F.col("loc.lat")).alias("lat"),
        F.when(same, F.col("loc.lon")).alias("lon"),
        F.col("attacks").cast("bigint"),
        rank.cast("int").alias("rank"),
    ).withColumn("top10", F.col("rank") <= 10)


def attack_paths(enriched: DataFrame, top_n: int = 8) -> DataFrame:
    """Country -> service and service -> class edges among the busiest countries and services."""
    # The (country, service, class) counts are small and feed three aggregates;
    # writing them once to the checkpoint folder keeps the flows to a single pass.
    triples = reliable_checkpoint(
        attacks(enriched).groupBy("country", "service", "predicted_class").agg(F.count(F.lit(1)).alias("n")))

    def top(col: str) -> DataFrame:
        return triples.groupBy(col).agg(F.sum("n").alias("t")).orderBy(F.desc("t"), F.asc(col)).limit(top_n).select(col)

    top_countries, top_services = top("country"), top("service")
    cs = (
        triples.join(F.broadcast(top_countries), "country", "left_semi")
        .join(F.broadcast(top_services), "service", "left_semi")
        .groupBy("country", "service").agg(F.sum("n").alias("flows"))
        .select(F.lit("country_service").alias("kind"), F.col("country").alias("source"),
                F.col("service").alias("target"), "flows")
    )
    sc = (
        triples.join(F.broadcast(top_services), "service", "left_semi")
        .groupBy("service", "predicted_class").agg(F.sum("n").alias("flows"))
        .select(F.lit("service_class").alias("kind"), F.col("service").alias("source"),
                F.col("predicted_class").alias("target"), "flows")
    )
    return cs.unionByName(sc).select("kind", "source", "target", F.col("flows").cast("bigint"))


def campaign_timeline(enriched: DataFrame, bins: int = 8) -> DataFrame:
    """Equal-width ts bins over a run's attacks, closed on the right, with each bin's leaders."""
    att = attacks(enriched).filter(F.col("ts").isNotNull()).select(
        "flow_id", "ts", F.unix_micros("ts").alias("x"), "severity", "kill_chain_stage", "predicted_class"
    )
    bounds = att.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    span = F.col("hi") - F.col("lo")
    bin_expr = F.when(span == 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.expr("ceil(((x - lo) * least(greatest(1, n), {0})) / (hi - lo))".format(bins)))
    )
    binned = attach_row(att, bounds).select(
        "flow_id", "ts", "x", "severity", "kill_chain_stage", "predicted_class", bin_expr.cast("int").alias("bin")
    )
    # One pass over the attacks: a compact pre-aggregate per (bin, stage, class,
    # severity) with the earliest (ts, flow_id), written to the shared checkpoint
    # folder; the bin figures and both leaders derive from it.
    pre = reliable_checkpoint(binned.groupBy("bin", "kill_chain_stage", "predicted_class", "severity").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo_ts"), F.max("ts").alias("hi_ts"),
        F.min(F.struct("x", "flow_id")).alias("first"),
    ))
    per_bin = pre.groupBy("bin").agg(
        F.min("lo_ts").alias("first_ts"), F.max("hi_ts").alias("last_ts"), F.sum("n").alias("events"),
        F.sum(F.when(F.col("severity") == "Critical", F.col("n")).otherwise(0)).alias("critical"),
        F.sum(F.when(F.col("severity") == "High", F.col("n")).otherwise(0)).alias("high"),
    )

    def leader(col: str, alias: str) -> DataFrame:
        counted = pre.groupBy("bin", col).agg(F.sum("n").alias("c"), F.min("first").alias("first"))
        key = F.struct(F.col("c"), (-F.col("first.x")).alias("nx"), (-F.col("first.flow_id")).alias("nf"))
        return counted.groupBy("bin").agg(F.max_by(col, key).alias(alias))

    return (
        per_bin.join(leader("kill_chain_stage", "top_stage"), "bin")
        .join(leader("predicted_class", "top_class"), "bin")
        .select("bin", "first_ts", "last_ts", F.col("events").cast("bigint"), F.col("critical").cast("bigint"),
                F.col("high").cast("bigint"), "top_stage", "top_class")
    )




def attack_surface(enriched: DataFrame, limit: int = 12) -> DataFrame:
    att = attacks(enriched)
    per_class = att.groupBy("service", "dest_port", "predicted_class").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("severity").isin("Critical", "High")).alias("ch"),
    )
    groups = per_class.groupBy("service", "dest_port").agg(
        F.sum("c").alias("events"),
        F.sum("ch").alias("critical_high"),
        F.slice(
            F.transform(F.sort_array(F.collect_list(F.struct((-F.col("c")).alias("nc"), F.col("predicted_class").alias("v")))),
                        lambda s: s["v"]),
            1, 3,
        ).alias("top_classes"),
    )
    order = [F.desc("critical_high"), F.desc("events"), F.asc("service"), F.asc("dest_port")]
    top = groups.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "service", "dest_port", F.col("events").cast("bigint"), F.col("critical_high").cast("bigint"), "top_classes",
    )


def remediation_plan(run_scores: DataFrame) -> DataFrame:
    """One plan line per attack class seen in the run's scores."""
    classes = run_scores.select("predicted_class").filter(is_attack()).distinct()
    spark = run_scores.sparkSession
    wording = spark.createDataFrame(
        [(k, obj, acts[0]) for k, (obj, acts) in CLASS_RESPONSE.items()],
        "predicted_class string, objective string, first_action string",
    )
    cls = F.col("predicted_class")
    plan = classes.join(F.broadcast(wording), "predicted_class", "left").select(
        "predicted_class",
        F.coalesce(class_context(cls, "priority"), F.lit("P4")).alias("priority"),
        F.coalesce(class_context(cls, "owner"), F.lit("security operations")).alias("owner"),
        F.coalesce("objective", F.lit("Investigate the unexpected class")).alias("objective"),
        F.coalesce("first_action", F.lit("Review the flows in context")).alias("first_action"),
    )
    position = F.row_number().over(Window.orderBy("priority", "predicted_class"))
    return plan.select(position.cast("int").alias("position"), "predicted_class", "priority", "owner", "objective",
                       "first_action")


def next_actions(top_classes: F.Column) -> F.Column:
    """Three actions for each class of an array of classes, in order."""
    pairs = []
    for k, (_, acts) in CLASS_RESPONSE.items():
        pairs += [F.lit(k), F.array(*[F.lit(a) for a in acts])]
    actions = F.create_map(*pairs)
    return F.flatten(F.transform(top_classes, lambda c: F.coalesce(F.try_element_at(actions, c),
                                                                   F.array(*[F.lit(a) for a in ["Review the flows in context"] * 3]))))










def command_brief(enriched: DataFrame, quality: DataFrame) -> DataFrame:
    """One-row brief: status, totals, severity mix, confidence, leaders, techniques, quality, next actions.

    One pass over the flows builds a compact pre-aggregate per (class, technique,
    service, country, severity, 3-place confidence), written to the checkpoint
    folder; the totals, the exact median (counts as frequencies) and the three
    leaders all derive from it.
    """
    from flowscope.plans.sizing import attach_row

    pre = reliable_checkpoint(enriched.groupBy(
        "predicted_class", "mitre_id", "service", "country", "severity", "confidence").agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n")
    att = is_attack()
    totals = pre.agg(
        F.sum(n).alias("total_flows"),
        F.sum(F.when(att, n).otherwise(0)).alias("attack_count"),
        F.sum(F.when(F.col("severity") == "Critical", n).otherwise(0)).alias("critical"),
        F.sum(F.when(F.col("severity") == "High", n).otherwise(0)).alias("high"),
        F.sum(F.when(F.col("severity") == "Medium", n).otherwise(0)).alias("medium"),
        F.sum(F.when(F.col("confidence") < 0.65, n).otherwise(0)).alias("low_confidence"),
        round_half_up(F.percentile(F.col("confidence"), F.lit(0.5), n), 3).alias("median_confidence"),
        F.count_distinct(F.when(att, F.col("mitre_id"))).alias("technique_count"),
    )
    long = pre.filter(att).select(n, F.explode(F.array(
        F.struct(F.lit("class").alias("dim"), F.col("predicted_class").alias("v")),
        F.struct(F.lit("service").alias("dim"), F.col("service").alias("v")),
        F.struct(F.lit("country").alias("dim"), F.col("country").alias("v")),
    )).alias("d")).groupBy("d.dim", "d.v").agg(F.sum("n").alias("c"))
    ranked = long.withColumn("r", F.row_number().over(Window.partitionBy("dim").orderBy(F.desc("c"), F.asc("v"))))
    top = ranked.groupBy().agg(
        F.max(F.when((F.col("dim") == "class") & (F.col("r") == 1), F.col("v"))).alias("top_attack"),
        F.max(F.when((F.col("dim") == "class") & (F.col("r") == 1), F.col("c"))).alias("top_attack_count"),
        F.max(F.when((F.col("dim") == "service") & (F.col("r") == 1), F.col("v"))).alias("top_service"),
        F.max(F.when((F.col("dim") == "country") & (F.col("r") == 1), F.col("v"))).alias("top_country"),
        F.sort_array(F.collect_list(F.when((F.col("dim") == "class") & (F.col("r") <= 3),
                                           F.struct(F.col("r"), F.col("v"))))).alias("top3"),
    )
    row = attach_row(attach_row(totals, top), quality.select(F.col("score").alias("quality_score"),
                                                             F.col("grade").alias("quality_grade")))
    status = (
        F.when(F.col("critical") > 0, "CONTAINMENT REQUIRED").when(F.col("high") > 0, "INVESTIGATE NOW")
        .when(F.col("medium") > 0, "ELEVATED WATCH").otherwise("NORMAL MONITORING")
    )
    return row.select(
        status.alias("status"),
        F.coalesce("total_flows", F.lit(0)).cast("bigint").alias("total_flows"),
        F.coalesce("attack_count", F.lit(0)).cast("bigint").alias("attack_count"),
        ratio_or_zero(F.col("attack_count"), F.col("total_flows")).alias("attack_ratio"),
        F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical"),
        F.coalesce("high", F.lit(0)).cast("bigint").alias("high"),
        F.coalesce("medium", F.lit(0)).cast("bigint").alias("medium"),
        F.coalesce("low_confidence", F.lit(0)).cast("bigint").alias("low_confidence"), "median_confidence",
        F.coalesce("top_attack", F.lit("None")).alias("top_attack"),
        F.coalesce("top_attack_count", F.lit(0)).cast("bigint").alias("top_attack_count"),
        F.coalesce("top_service", F.lit("Unknown")).alias("top_service"),
        F.coalesce("top_country", F.lit("Unknown")).alias("top_country"),
        F.col("technique_count").cast("int"),
        F.col("quality_score").cast("int"), "quality_grade",
        next_actions(F.transform("top3", lambda s: s["v"])).alias("next_actions"),
    )


def incident_report_tables(enriched: DataFrame, audit_actions: DataFrame, top_n: int = 10) -> DataFrame:
    """The tables behind an incident report, as one long table of (section, rank, item, detail, value).

    Sections: dominant class (all flows), top techniques with tactic, top origin
    countries, one recommendation per attack class seen, and the audit trail by
    action type.
    """
    spark = enriched.sparkSession

    def ranked(df: DataFrame, section: str, item: F.Column, detail: F.Column, limit: int | None) -> DataFrame:
        order = [F.desc("value"), F.asc("item")]
        out = df.select(F.lit(section).alias("section"), item.alias("item"), detail.alias("detail"),
                        F.col("value").cast("bigint"))
        out = out.orderBy(*order).limit(limit) if limit else out
        return out.withColumn("rank", F.row_number().over(Window.partitionBy("section").orderBy(*order)).cast("int"))

    by_class = enriched.groupBy("predicted_class").agg(F.count(F.lit(1)).alias("value"))
    dominant = ranked(by_class, "dominant_class", F.col("predicted_class"),
                      F.format_string("%d flows", F.col("value")), 1)
    tech = attacks(enriched).groupBy("mitre_id", "mitre_technique", "tactic").agg(F.count(F.lit(1)).alias("value"))
    techniques = ranked(tech, "technique", F.col("mitre_id"),
                        F.concat(F.col("mitre_technique"), F.lit(" / "), F.col("tactic")), top_n)
    ctry = attacks(enriched).groupBy("country").agg(F.count(F.lit(1)).alias("value"))
    countries = ranked(ctry, "origin", F.col("country"), F.lit("attacks"), top_n)
    wording = spark.createDataFrame([(k, obj, acts[0]) for k, (obj, acts) in CLASS_RESPONSE.items()],
                                    "predicted_class string, objective string, first_action string")
    recs = attacks(enriched).groupBy("predicted_class").agg(F.count(F.lit(1)).alias("value")).join(
        F.broadcast(wording), "predicted_class", "left")
    recommendations = ranked(recs, "recommendation", F.col("predicted_class"),
                             F.concat_ws(": ", F.col("objective"), F.col("first_action")), None)
    audit = audit_actions.groupBy("action_type").agg(F.count(F.lit(1)).alias("value"))
    trail = ranked(audit, "audit", F.col("action_type"), F.lit("actions"), None)
    cols = ["section", "rank", "item", "detail", "value"]
    return dominant.select(*cols).unionByName(techniques.select(*cols)).unionByName(countries.select(*cols)) \
        .unionByName(recommendations.select(*cols)).unionByName(trail.select(*cols))
