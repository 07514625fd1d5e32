"""Enrichment: ATT&CK and kill-chain context, services and source origin.

Class context is a literal map column (eight fixed keys), so it costs no join.
Origins are a range join to a caller's address-range table. A bare range join
is a nested loop, so both sides get an equi-join key: the /16 block of the
address. Ranges never overlap, which bounds the exploded range table by
``ranges + 65,536`` rows whatever the range widths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, CLASS_CONTEXT, KILL_CHAIN
from flowscope.functions.network import ipv4_number, port_number, port_service
from flowscope.functions.numeric import round_half_up
from flowscope.operators.rules import with_advisories
from flowscope.plans.sizing import broadcast_if_small

INTERNAL_LO, INTERNAL_HI = 167772160, 184549375  # 10.0.0.0/8
ORIGIN_COLUMNS = ["country", "iso", "lat", "lon", "asn"]


def _context_map(index: int) -> Column:
    pairs = []
    for klass, ctx in CLASS_CONTEXT.items():
        pairs += [F.lit(klass), F.lit(ctx[index])]
    return F.create_map(*pairs)


def class_context(cls: Column, field: str) -> Column:
    """Technique id, technique name, tactic, stage, priority or owner of a class.

    Unknown classes read as BENIGN.
    """
    index = ["mitre_id", "mitre_technique", "tactic", "kill_chain_stage", "priority", "owner"].index(field)
    value = F.try_element_at(_context_map(index), cls)
    fallback = CLASS_CONTEXT[BENIGN][index]
    return F.coalesce(value, F.lit(fallback)) if fallback is not None else value


def stage_number(stage: Column) -> Column:
    pairs = []
    for i, name in enumerate(KILL_CHAIN, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), stage)


def range_blocks(ranges: DataFrame) -> DataFrame:
    """Address ranges exploded to the /16 blocks they touch (bounded: ranges do not overlap)."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("lo", 16), F.shiftright("hi", 16))).alias("block"),
        "lo", "hi", *ORIGIN_COLUMNS,
    )


def locate_addresses(df: DataFrame, ranges: DataFrame, addr_col: str = "src_addr",
                     max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add addr_num and the origin columns to ``df`` by range join on its address column.

    10.0.0.0/8 is Internal; an address in no range, or unreadable, is Unknown.
    """
    with_num = df.withColumn("addr_num", ipv4_number(F.col(addr_col))).withColumn(
        "_block", F.shiftright("addr_num", 16)
    )
    blocks = broadcast_if_small(range_blocks(ranges), max_broadcast_rows)
    matched = with_num.join(
        blocks,
        (with_num["_block"] == blocks["block"]) & with_num["addr_num"].between(blocks["lo"], blocks["hi"]),
        "left",
    )
    internal = F.col("addr_num").between(INTERNAL_LO, INTERNAL_HI)
    out = [F.col(c) for c in df.columns] + [F.col("addr_num")]
    out += [
        F.when(internal, F.lit("Internal")).otherwise(F.coalesce(blocks["country"], F.lit("Unknown"))).alias("country"),
        F.when(~internal | F.col("addr_num").isNull(), blocks["iso"]).alias("iso"),
        F.when(~internal | F.col("addr_num").isNull(), blocks["lat"]).alias("lat"),
        F.when(~internal | F.col("addr_num").isNull(), blocks["lon"]).alias("lon"),
        F.when(~internal | F.col("addr_num").isNull(), blocks["asn"]).alias("asn"),
    ]
    return matched.select(*out)


ORIGIN_TYPES = {"addr_num": "bigint", "country": "string", "iso": "string", "lat": "double", "lon": "double", "asn": "string"}

ENRICHED_COLUMNS = [
    "flow_id", "predicted_class", "confidence", "severity", "top_rule_id", "advisory_title", "mitre_id",
    "mitre_technique", "tactic", "kill_chain_stage", "country", "iso", "lat", "lon", "asn", "dest_port",
    "service",
]


def enrich_flows(scored: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """Scored flows to enriched flows: top advisory, class context, origin and service.

    Returns the enriched columns plus the working columns later steps need
    (unrounded confidence, advisories, sensor, ts, raw features). Without ``ranges``
    the origin columns are null and nothing is joined.
    """
    advised = with_advisories(scored)
    if ranges is None:
        located = advised.select("*", *[F.lit(None).cast(t).alias(c) for c, t in ORIGIN_TYPES.items()])
    else:
        located = locate_addresses(advised, ranges)
    cls = F.col("predicted_class")
    benign = cls == F.lit(BENIGN)
    first = F.try_element_at(F.col("advisories"), F.lit(1))
    return located.select(
        "*",
        F.col("confidence").alias("confidence_raw"),
        round_half_up("confidence", 3).alias("confidence_3"),
        F.coalesce(first["severity"], F.lit("Informational")).alias("severity"),
        first["rule_id"].alias("top_rule_id"),
        F.coalesce(first["title"], F.lit("No advisory")).alias("advisory_title"),
        class_context(cls, "mitre_id").alias("mitre_id"),
        class_context(cls, "mitre_technique").alias("mitre_technique"),
        class_context(cls, "tactic").alias("tactic"),
        class_context(cls, "kill_chain_stage").alias("kill_chain_stage"),
        F.coalesce(port_number("destination_port"), F.lit(0)).cast("bigint").alias("dest_port"),
        port_service("destination_port").alias("service"),
        F.when(benign, F.lit("Internal")).otherwise(F.col("country")).alias("_country"),
        *[F.when(~benign, F.col(c)).alias(f"_{c}") for c in ["iso", "lat", "lon", "asn"]],
    ).drop("confidence", "country", "iso", "lat", "lon", "asn").select(
        "*",
        F.col("confidence_3").alias("confidence"),
        F.col("_country").alias("country"),
        *[F.col(f"_{c}").alias(c) for c in ["iso", "lat", "lon", "asn"]],
    ).drop("confidence_3", "_country", "_iso", "_lat", "_lon", "_asn")


def enriched_view(enriched: DataFrame) -> DataFrame:
    """The published enriched-flow columns only."""
    return enriched.select(*ENRICHED_COLUMNS)
