"""The ten advisory rules and everything derived from them, as column expressions.

Rules read a scored flow: its predicted class, unrounded confidence ``c`` and
cleaned packet rate ``flow_packets_s`` (missing never exceeds a threshold).
Every rule is evaluated in one projection; fired advisories become an array of
structs sorted by severity rank, advisory confidence and rule number, so no rule
ever needs a join, a UDF or a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.catalog import (
    BENIGN,
    FEATURES,
    RATE_ALERT_PPS,
    RULES,
    SEVERITY_CF,
    SEVERITY_RANK,
    UNSURE_CONFIDENCE,
)
from flowscope.functions.numeric import finite

ADVISORY_FIELDS = ["rule_number", "rule_id", "severity", "title", "advisory_confidence"]


def rule_conditions(cls: Column, c: Column, pps: Column) -> list[tuple[tuple, Column, Column]]:
    """(rule, fires, advisory confidence) for the ten rules in rule-number order."""
    attack = cls != F.lit(BENIGN)
    rate_hit = F.coalesce(finite(pps) > F.lit(RATE_ALERT_PPS), F.lit(False))
    class_conf = {
        "DDoS": 0.6 + 0.4 * c, "DoS": 0.6 + 0.4 * c, "PortScan": 0.55 + 0.45 * c,
        "BruteForce": 0.65 + 0.35 * c, "Botnet": 0.7 + 0.3 * c, "WebAttack": 0.55 + 0.45 * c,
        "Infiltration": 0.6 + 0.4 * c,
    }
    out = []
    for rule in RULES:
        number, _, klass, _, _ = rule
        if klass == BENIGN:
            fires, conf = cls == F.lit(BENIGN), c
        elif klass is not None:
            fires, conf = cls == F.lit(klass), F.least(F.lit(1.0), class_conf[klass])
        elif number == 9:
            fires, conf = attack & (c > 0) & (c < F.lit(UNSURE_CONFIDENCE)), 1.0 - c
        else:
            fires, conf = attack & rate_hit, F.lit(0.9)
        out.append((rule, F.coalesce(fires, F.lit(False)), conf.cast("double")))
    return out


def advisories_column(cls: str = "predicted_class", conf: str = "confidence", pps: str = "flow_packets_s") -> Column:
    """array<struct<rule_number, rule_id, severity, title, advisory_confidence>> in position order."""
    entries = []
    for (number, rule_id, _, severity, title), fires, aconf in rule_conditions(F.col(cls), F.col(conf), F.col(pps)):
        entries.append(
            F.when(
                fires,
                F.struct(
                    F.lit(-SEVERITY_RANK[severity]).alias("neg_rank"),
                    (-aconf).alias("neg_conf"),
                    F.lit(number).alias("rule_number"),
                    F.lit(rule_id).alias("rule_id"),
                    F.lit(severity).alias("severity"),
                    F.lit(title).alias("title"),
                    aconf.alias("advisory_confidence"),
                ),
            )
        )
    ordered = F.sort_array(F.array_compact(F.array(*entries)))
    return F.transform(ordered, lambda s: F.struct(*[s[f].alias(f) for f in ADVISORY_FIELDS]))


def with_advisories(df: DataFrame) -> DataFrame:
    """Add the ``advisories`` array to scored flows."""
    return df.withColumn("advisories", advisories_column())


def advisories_long(flows_with_advisories: DataFrame) -> DataFrame:
    """One row per flow and fired advisory, with its 1-based position."""
    return flows_with_advisories.select(
        "flow_id", F.posexplode("advisories").alias("pos", "a")
    ).select(
        "flow_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.rule_id").alias("rule_id"),
        F.col("a.severity").alias("severity"),
        F.col("a.advisory_confidence").alias("advisory_confidence"),
    )


def top_advisory_columns(advisories: str = "advisories") -> list[Column]:
    """Per-flow summary columns of an advisory array."""
    a = F.col(advisories)
    first = F.try_element_at(a, F.lit(1))
    return [
        first["rule_id"].alias("top_rule_id"),
        F.coalesce(first["title"], F.lit("No advisory")).alias("top_title"),
        F.coalesce(first["severity"], F.lit("Informational")).alias("top_severity"),
        F.size(a).cast("int").alias("advisory_count"),
        F.transform(a, lambda s: s["rule_id"]).alias("rule_ids"),
        F.array_max(F.transform(a, lambda s: s["advisory_confidence"])).alias("max_advisory_confidence"),
    ]


def top_advisory(flows_with_advisories: DataFrame) -> DataFrame:
    return flows_with_advisories.select("flow_id", *top_advisory_columns())


def rule_trace(scored: DataFrame) -> DataFrame:
    """Audit trace per flow: LOAD_WM, MATCH per rule with FIRE after each hit, HALT."""

    def step(cycle: int, action: str, rule_id, matched, severity) -> Column:
        return F.struct(
            F.lit(cycle).alias("cycle"),
            F.lit(action).alias("action"),
            F.lit(rule_id).cast("string").alias("rule_id") if not isinstance(rule_id, Column) else rule_id.alias("rule_id"),
            (matched if isinstance(matched, Column) else F.lit(matched)).alias("matched"),
            (severity if isinstance(severity, Column) else F.lit(severity).cast("string")).alias("severity"),
        )

    parts = [F.array(step(0, "LOAD_WM", None, False, None))]
    for (number, rule_id, _, severity, _), fires, _ in rule_conditions(
        F.col("predicted_class"), F.col("confidence"), F.col("flow_packets_s")
    ):
        sev = F.when(fires, F.lit(severity))
        match = step(1, "MATCH", F.lit(rule_id), fires, sev)
        fire = step(1, "FIRE", F.lit(rule_id), True, F.lit(severity))
        parts.append(F.when(fires, F.array(match, fire)).otherwise(F.array(match)))
    parts.append(F.array(step(2, "HALT", None, False, None)))
    steps = F.concat(*parts)
    return scored.select("flow_id", F.posexplode(steps).alias("pos", "s")).select(
        "flow_id",
        (F.col("pos") + 1).cast("int").alias("step"),
        F.col("s.cycle").cast("int").alias("cycle"),
        F.col("s.action").alias("action"),
        F.col("s.rule_id").alias("rule_id"),
        F.col("s.matched").alias("matched"),
        F.col("s.severity").alias("severity"),
    )


def why_edges(flows_with_advisories: DataFrame) -> DataFrame:
    """Proof tree per flow as (node, parent) rows: root, model evidence, rule and condition nodes."""

    def node(node_id, parent, kind, depth, rule_id, leaf, answer, text) -> Column:
        return F.struct(
            node_id.cast("int").alias("node_id"),
            parent.cast("int").alias("parent_id"),
            F.lit(kind).alias("kind"),
            F.lit(depth).alias("depth"),
            rule_id.cast("string").alias("rule_id"),
            F.lit(leaf).alias("is_leaf"),
            answer.cast("string").alias("answer"),
            text.alias("detail"),
        )

    cls = F.col("predicted_class")
    conf_txt = F.format_number(F.col("confidence"), 3)
    root = node(F.lit(1), F.lit(None), "root", 0, F.lit(None), False, cls,
                F.concat(F.lit("Why is this flow "), cls, F.lit("?")))
    model = node(F.lit(2), F.lit(1), "model", 1, F.lit(None), True, cls,
                 F.concat(F.lit("Model called it "), cls, F.lit(" with confidence "), conf_txt))
    per_rule = F.transform(
        F.col("advisories"),
        lambda a, i: F.array(
            node(2 * (i + 1) + 1, F.lit(1), "rule", 1, a["rule_id"], False, a["severity"], a["title"]),
            node(2 * (i + 1) + 2, 2 * (i + 1) + 1, "condition", 2, a["rule_id"], True, a["severity"],
                 F.concat(F.lit("Condition of "), a["rule_id"], F.lit(" held"))),
        ),
    )
    nodes = F.concat(F.array(root, model), F.flatten(per_rule))
    return flows_with_advisories.select("flow_id", F.inline(nodes))


def _cf_combine(a: Column, b: Column) -> Column:
    den = 1.0 - F.least(F.abs(a), F.abs(b))
    mixed = F.when(den < F.lit(1e-9), F.when(a + b >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))).otherwise((a + b) / den)
    return F.when((a >= 0) & (b >= 0), a + b * (1.0 - a)).when((a <= 0) & (b <= 0), a + b * (1.0 + a)).otherwise(mixed)


def certainty_factors(scored: DataFrame) -> DataFrame:
    """MYCIN-style fold of model evidence (2c - 1) with the fired rules, in rule-number order."""
    from flowscope.functions.numeric import round_half_up

    values = [
        F.when(fires, F.lit(SEVERITY_CF[severity]))
        for (_, _, _, severity, _), fires, _ in rule_conditions(
            F.col("predicted_class"), F.col("confidence"), F.col("flow_packets_s")
        )
    ]
    initial = 2.0 * round_half_up(F.col("confidence"), 3) - 1.0
    empty = F.array().cast("array<double>")
    folded = F.aggregate(
        F.array_compact(F.array(*values)),
        F.struct(initial.alias("a"), empty.alias("running")),
        lambda acc, b: F.struct(
            _cf_combine(acc["a"], b).alias("a"),
            F.concat(acc["running"], F.array(_cf_combine(acc["a"], b))).alias("running"),
        ),
    )
    final = folded["a"]
    strength = (
        F.when(F.abs(final) >= 0.9, "Very strong").when(F.abs(final) >= 0.7, "Strong")
        .when(F.abs(final) >= 0.5, "Moderate").when(F.abs(final) >= 0.2, "Weak").otherwise("Negligible")
    )
    return scored.select(
        "flow_id",
        initial.alias("initial_cf"),
        folded["running"].alias("running"),
        final.alias("final_cf"),
        strength.alias("strength"),
    )


def rule_inventory(spark: SparkSession) -> DataFrame:
    """The ten rules as a tiny table: number, id, class tested, severity, title."""
    return spark.createDataFrame(
        [(n, rid, cls, sev, title) for n, rid, cls, sev, title in RULES],
        "rule_number int, rule_id string, class string, severity string, title string",
    )


def rule_coverage(flows_with_advisories: DataFrame) -> DataFrame:
    """Hits per rule over real flows, with the smallest flow_id it fired on and that flow's position."""
    spark = flows_with_advisories.sparkSession
    hits = advisories_long(flows_with_advisories).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("flow_id").alias("first_flow_id"),
        F.min_by("position", "flow_id").cast("int").alias("first_position"),
    )
    return (
        rule_inventory(spark)
        .join(F.broadcast(hits), "rule_id", "left")
        .select(
            "rule_number", "rule_id", "class", "severity",
            F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
            "first_flow_id", "first_position",
        )
    )


def threshold_class(pps: Column, syn: Column) -> Column:
    """Model-free baseline: packet rate and SYN thresholds, first hit wins."""
    p = F.coalesce(finite(pps), F.lit(0.0))
    s = F.coalesce(finite(syn), F.lit(0.0))
    return (
        F.when(p > F.lit(RATE_ALERT_PPS), F.lit("DDoS"))
        .when(s > 100, F.lit("PortScan"))
        .when(p > 10000, F.lit("DoS"))
        .otherwise(F.lit(BENIGN))
    )


USER_RULE_FIELDS = [*FEATURES, "confidence"]
USER_RULE_OPS = [">", ">=", "<", "<=", "==", "!="]


#: Rules counted in one pass over the flows. More rules take more passes.
USER_RULES_PER_PASS = 250


def _rule_condition(feature: str, op: str, value: float | None) -> Column:
    """Whether a flow meets ``feature op value``; a missing value or threshold meets only ``!=``."""
    x = finite(F.col(feature).cast("double"))
    if value is None:
        return F.lit(op == "!=")
    v = F.lit(float(value))
    holds = {">": x > v, ">=": x >= v, "<": x < v, "<=": x <= v, "==": x == v, "!=": x != v}[op]
    return F.coalesce(holds, F.lit(op == "!="))


def user_rule_matches(user_rules: DataFrame, flows: DataFrame) -> DataFrame:
    """Evaluate analyst rules ``feature op value`` over flows: matches, total, rate, error.

    Every distinct rule becomes a conditional count, and one aggregate over the flows holds
    ``USER_RULES_PER_PASS`` of them, so a flow is read once and never copied per rule. The rules
    are what analysts wrote by hand, so they fit the driver. Missing values (null, NaN,
    infinities) and null thresholds match only ``!=``.
    """
    spark = user_rules.sparkSession
    valid = F.col("feature").isin(USER_RULE_FIELDS) & F.col("op").isin(USER_RULE_OPS)
    tests = [tuple(r) for r in user_rules.filter(valid).select("feature", "op", "value").distinct().collect()]
    total, counted = None, []
    for start in range(0, max(len(tests), 1), USER_RULES_PER_PASS):
        block = tests[start:start + USER_RULES_PER_PASS]
        total, *matches = flows.agg(F.count(F.lit(1)), *[F.count_if(_rule_condition(*t)) for t in block]).first()
        counted += [(*t, n) for t, n in zip(block, matches, strict=True)]
    counts = F.broadcast(spark.createDataFrame(counted, "_feature string, _op string, _value double, matches bigint"))
    same = (F.col("feature") == F.col("_feature")) & (F.col("op") == F.col("_op")) & F.col("value").eqNullSafe(F.col("_value"))
    error = (
        F.when(~F.col("feature").isin(USER_RULE_FIELDS), F.concat(F.lit("unknown feature: "), F.col("feature")))
        .when(~F.col("op").isin(USER_RULE_OPS), F.concat(F.lit("unsupported operator: "), F.col("op")))
    )
    matches = F.coalesce("matches", F.lit(0)).cast("bigint")
    return user_rules.join(counts, same, "left").select(
        "id", "feature", "op", matches.alias("matches"), F.lit(total).cast("bigint").alias("total"),
        (matches / F.lit(float(max(total, 1)))).alias("rate"), error.alias("error"))
