"""Behaviour over time that no single flow shows: sweeps, bursts and campaigns.

A busy source or sensor may hold a large part of all flows, so none of these orders the flows
of one source or sensor. Flows are first counted per time slot; windows run over the slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, DASH, KILL_CHAIN
from flowscope.functions.network import port_number
from flowscope.operators.enrich import stage_number
from flowscope.operators.flows import distinct_flows
from flowscope.session import reliable_checkpoint

HOUR_SECONDS = 3600


def hour_number(ts: Column | str) -> Column:
    """Hours since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(ts) / HOUR_SECONDS)


def hour_start(number: Column | str) -> Column:
    return F.timestamp_seconds(F.col(number) * HOUR_SECONDS if isinstance(number, str) else number * HOUR_SECONDS)


def port_sweeps(flow_log: DataFrame, scores: DataFrame, min_targets: int = 20) -> DataFrame:
    """Sources that probe at least ``min_targets`` pairs of host and port within an hour.

    ``missed`` tells that the scores call none of the source's flows in that hour a port scan.
    """
    flows = distinct_flows(flow_log.select("flow_id", "ts", "src_addr", "dst_addr", "destination_port"))
    probes = flows.withColumn("port", port_number("destination_port")).filter("port IS NOT NULL").join(
        scores.select("flow_id", "predicted_class"), "flow_id", "left")
    targets = probes.groupBy("src_addr", hour_number("ts").alias("hour"), "dst_addr", "port").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("predicted_class") == "PortScan").alias("flagged"))
    sweeps = targets.groupBy("src_addr", "hour").agg(
        F.sum("flows").alias("flows"), F.count(F.lit(1)).alias("targets"),
        F.count_distinct("dst_addr").alias("hosts"), F.count_distinct("port").alias("ports"),
        F.sum("flagged").alias("flagged")).filter(F.col("targets") >= min_targets)
    kind = F.when(F.col("hosts") == 1, "vertical").when(F.col("ports") == 1, "horizontal").otherwise("mixed")
    return sweeps.select("src_addr", hour_start("hour").alias("hour"), "flows", "targets", "hosts", "ports",
                         kind.alias("kind"), "flagged", (F.col("flagged") == 0).alias("missed"))


def sensor_hours(flow_log: DataFrame, scores: DataFrame, window_hours: int = 24, factor: float = 3.0) -> DataFrame:
    """Flows and attacks per sensor and hour against the medians of the hours before.

    Hours without flows between a sensor's first and last one count as zeros. A burst is a count
    of at least ``factor`` times the median, or times 1 where the median is lower.
    """
    flows = distinct_flows(flow_log.select("flow_id", "sensor", "ts"))
    attacks = scores.filter(F.col("predicted_class") != BENIGN).select("flow_id", F.lit(1).alias("attack"))
    seen = flows.join(attacks, "flow_id", "left").groupBy("sensor", hour_number("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"), F.count("attack").alias("attacks"))
    later = F.lead("hour").over(Window.partitionBy("sensor").orderBy("hour"))
    # Each hour with flows also brings the empty hours up to the next one.
    every = seen.withColumn("until", F.coalesce(later - 1, F.col("hour"))).select(
        "sensor", F.posexplode(F.sequence("hour", "until")).alias("after", "hour"), "flows", "attacks")
    own = F.col("after") == 0
    every = every.select("sensor", "hour", *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in ["flows", "attacks"]])
    before = Window.partitionBy("sensor").orderBy("hour").rowsBetween(-window_hours, -1)
    medians = every.select("*", *[F.percentile(c, F.lit(0.5)).over(before).alias(f"{c}_median") for c in ["flows", "attacks"]])

    def burst(c: str) -> Column:
        limit = factor * F.greatest(F.col(f"{c}_median"), F.lit(1.0))
        return (F.col(f"{c}_median").isNotNull() & (F.col(c) >= limit)).alias(f"{c}_burst")
    return medians.select("sensor", hour_start("hour").alias("hour"), "flows", "attacks", "flows_median",
                          "attacks_median", burst("flows"), burst("attacks"))


def attacker_campaigns(attacks: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Split each source's attacks wherever it pauses for more than ``gap_minutes``.

    Slots are as long as the gap, so no pause within one is long enough to split it: only each
    slot's first and last attack matter, and a source's attacks never need to be ordered.
    """
    gap = gap_minutes * 60_000_000
    slot = F.floor(F.unix_micros("ts") / F.lit(gap))
    parts = reliable_checkpoint(attacks.groupBy("src_addr", slot.alias("slot"), "dst_addr", "kill_chain_stage").agg(
        F.min(F.struct("ts", "flow_id")).alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("severity").isin("Critical", "High")).alias("critical_high")))

    slots = parts.groupBy("src_addr", "slot").agg(F.min("first.ts").alias("start"), F.max("last").alias("end"))
    in_order = Window.partitionBy("src_addr").orderBy("slot")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    slots = slots.withColumn("splits", F.coalesce(pause > gap, F.lit(False)).cast("int")).select(
        "src_addr", "slot", (F.sum("splits").over(in_order) + 1).cast("int").alias("campaign"))

    firsts = [F.struct(F.min(F.when(F.col("kill_chain_stage") == s, F.col("first"))).alias("at"), F.lit(s).alias("stage"))
              for s in [*KILL_CHAIN, DASH]]
    stages = F.transform(F.array_sort(F.filter(F.array(*firsts), lambda x: x["at"].isNotNull())), lambda x: x["stage"])
    campaigns = parts.join(slots, ["src_addr", "slot"]).groupBy("src_addr", "campaign").agg(
        F.min("first.ts").alias("first_ts"), F.max("last").alias("last_ts"), F.sum("events").alias("events"),
        F.count_distinct("dst_addr").alias("targets"), F.sum("critical_high").alias("critical_high"),
        stages.alias("stages"))
    furthest = F.array_max(F.transform("stages", stage_number))
    return campaigns.select(
        "*", F.try_element_at(F.array(*[F.lit(s) for s in KILL_CHAIN]), furthest).alias("furthest_stage"),
        F.coalesce(furthest > stage_number(F.col("stages")[0]), F.lit(False)).alias("escalated"))
