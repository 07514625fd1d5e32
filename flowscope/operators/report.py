"""The incident report of a scoring run: its tables, and one readable document made from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, CLASS_RESPONSE
from flowscope.functions.numeric import ratio_or_zero, round_half_up
from flowscope.functions.severity import severity_of_rank, severity_rank
from flowscope.session import reliable_checkpoint

TITLES = {"classes": "Traffic by class", "techniques": "Commonest techniques", "countries": "Commonest origins",
          "recommendations": "What to do", "operators": "Latest operator actions"}
COLUMNS = {"item": "string", "detail": "string", "events": "bigint", "percent": "double", "advice": "string", "at": "timestamp"}


def report_counts(enriched: DataFrame) -> DataFrame:
    """Flows, highest severity and advisories by class, by technique and by country, all from one pass over the flows."""
    keys = ["predicted_class", "mitre_id", "tactic", "country"]
    sections = F.grouping_id(*keys)  # a bit for each key that a row is not grouped by
    counts = enriched.select(*keys, severity_rank("severity").alias("rank"), F.size("advisories").alias("fired")).groupingSets(
        [["predicted_class"], ["mitre_id", "tactic"], ["country"]], *keys).agg(
        sections.alias("kind"), F.count("*").alias("events"), F.max("rank").alias("rank"), F.sum("fired").alias("fired"))
    section = F.when(F.col("kind") == 0b0111, "classes").when(F.col("kind") == 0b1001, "techniques").otherwise("countries")
    return reliable_checkpoint(counts.select(
        section.alias("section"), F.coalesce("predicted_class", "mitre_id", "country").alias("item"), F.col("tactic").alias("detail"),
        "events", "rank", "fired"))


def report_tables(counts: DataFrame, audit_actions: DataFrame, top: int = 10, newest: int = 25) -> DataFrame:
    """(section, position, ...) of every line of the report, BENIGN included; columns that a section lacks are null."""
    def lines(rows: DataFrame, order: list[Column], **columns: Column) -> DataFrame:
        values = [columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()]
        place = F.row_number().over(Window.partitionBy("section").orderBy(*order)).cast("int")
        return rows.select("section", place.alias("position"), *values)

    share = F.col("events") / F.sum("events").over(Window.partitionBy("section"))
    counted = lines(counts, [F.desc("events"), F.asc("item")], item=F.col("item"), detail=F.col("detail"), events=F.col("events"),
                    percent=F.when(F.col("section") == "classes", round_half_up(100.0 * share, 1)))
    counted = counted.filter((F.col("section") == "classes") | (F.col("position") <= top))

    advice = F.create_map(*[F.lit(x) for name, (aim, actions) in CLASS_RESPONSE.items() for x in (name, f"{aim}: {actions[0]}.")])
    attacks = counts.filter((F.col("section") == "classes") & (F.col("item") != BENIGN)).agg(F.collect_list("item").alias("names"))
    seen = attacks.select(F.lit("recommendations").alias("section"), F.explode_outer("names").alias("name"))
    calm = F.when(F.col("name").isNull(), "No attack was found: keep watching.").otherwise("Have an analyst look at these flows.")
    advised = lines(seen, [F.asc("name")], item=F.col("name"), advice=F.coalesce(F.try_element_at(advice, F.coalesce("name", F.lit(""))), calm))

    latest = [F.desc("ts_utc"), F.desc("id")]
    actions = audit_actions.orderBy(*latest).limit(newest).withColumn("section", F.lit("operators"))
    logged = lines(actions, latest, item=F.col("action_type"), detail=F.col("target"), at=F.col("ts_utc"))
    return counted.unionByName(advised).unionByName(logged)


def report_document(run_id: str, counts: DataFrame, tables: DataFrame) -> str:
    """The report in Markdown. Only its own lines are collected: every class, and limited lists."""
    total = counts.filter("section = 'classes'").agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("flows"), F.coalesce(F.sum(F.when(F.col("item") != BENIGN, F.col("events"))), F.lit(0)).alias("attacks"),
        F.max("rank").alias("rank"), F.coalesce(F.sum("fired"), F.lit(0)).alias("fired"))
    head = total.select("*", ratio_or_zero(F.col("attacks"), F.col("flows")).alias("ratio"),
                        F.coalesce(severity_of_rank(F.col("rank")), F.lit("Informational")).alias("severity")).first()
    out = [f"# Incident report: {run_id}", "", f"- Flows: {head.flows}", f"- Attacks: {head.attacks} ({100 * head.ratio:.1f} %)",
           f"- Highest severity: {head.severity}", f"- Advisories fired: {head.fired}"]
    found = tables.orderBy("position").collect()
    for section, title in TITLES.items():
        out += ["", f"## {title}", ""]
        for r in (r for r in found if r.section == section):
            facts = [r.item, r.detail, None if r.events is None else f"{r.events} flows", None if r.percent is None else f"{r.percent} %",
                     r.advice, r.at and f"{r.at:%Y-%m-%d %H:%M:%S}"]
            out.append(f"{r.position}. " + ", ".join(" ".join(str(f).split()) for f in facts if f not in (None, "")))
    return "\n".join(out) + "\n"
