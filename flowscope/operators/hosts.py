"""What attacked hosts and attacking sources need: cases per host, breached logins, a block list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, UNSURE_CONFIDENCE
from flowscope.functions.network import ipv4_number, port_number
from flowscope.functions.numeric import finite
from flowscope.operators.flows import copies_once, distinct_flows
from flowscope.operators.sampling import global_order
from flowscope.operators.triage import recommended_actions
from flowscope.plans.sizing import broadcast_if_small
from flowscope.session import reliable_checkpoint

#: How much an event weighs by the criticality of its host.
CRITICALITY_WEIGHT = {"Critical": 4, "High": 3, "Medium": 2, "Low": 1}


def latest_assets(assets: DataFrame) -> DataFrame:
    """One inventory row for each address: the latest record, which corrects earlier ones."""
    last = F.max_by(F.struct("asset_id", "host_name", "owner", "criticality"), F.struct("recorded_at", "asset_id"))
    return assets.groupBy("addr").agg(last.alias("a")).select("addr", "a.*")


def host_cases(attacks: DataFrame, assets: DataFrame) -> DataFrame:
    """One case per attacked host and class, ranked by severity and by what the host is worth.

    ``attacks`` has dst_addr, predicted_class, severity and top_rule_id. They are counted before
    anything else, so a host under heavy attack is a few rows when the inventory joins.
    """
    key = ["dst_addr", "predicted_class"]
    by_rule = attacks.groupBy(*key, "top_rule_id").agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(F.col("severity") == s).alias(s.lower()) for s in ["Critical", "High", "Medium"]])
    # Most events first; among equals the name that sorts first.
    ranked = F.array_sort(F.collect_list(F.when(F.col("top_rule_id").isNotNull(), F.struct((-F.col("events")).alias("n"), "top_rule_id"))))
    cases = by_rule.groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in ["events", "critical", "high", "medium"]], F.try_element_at(ranked, F.lit(1))["top_rule_id"].alias("top_rule_id"))
    named = F.initcap(F.regexp_replace("criticality", r"^\s+|\s+$", ""))
    level = F.when(named.isin(*CRITICALITY_WEIGHT), named).otherwise("Medium")
    weight = F.element_at(F.create_map(*[F.lit(x) for pair in CRITICALITY_WEIGHT.items() for x in pair]), F.col("level"))
    risk = (100 * F.col("critical") + 55 * F.col("high") + 20 * F.col("medium")) * weight / 100
    board = cases.join(latest_assets(assets).withColumnRenamed("addr", "dst_addr"), "dst_addr", "left").withColumn("level", level).withColumn("risk", risk)
    order = F.struct((-F.col("risk")).alias("r"), (-F.col("events")).alias("e"), "dst_addr")
    placed = global_order(board.withColumn("_key", order), "_key", "predicted_class", "place")
    return placed.select(
        (F.col("place") + 1).cast("int").alias("position"), *key, "asset_id", "host_name", "owner", F.col("level").alias("criticality"),
        "events", "critical", "high", "medium", "risk", "top_rule_id",
        recommended_actions(F.col("top_rule_id"), F.col("predicted_class")).alias("actions"))


def login_breaches(flow_log: DataFrame, scores: DataFrame, days: int = 30, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """For each service under password guessing, the normal-looking sessions its guesser had later.

    Services under guessing are few, so they are found first, and the flow log is then searched
    for their sessions where it lies: only sessions of a guesser at its target are shuffled.
    """
    key = ["src_addr", "dst_addr", "port"]
    flows = flow_log.withColumn("port", port_number("destination_port")).where("port is not null")
    guessing = copies_once(scores.where("predicted_class = 'BruteForce'").select("flow_id"), ["flow_id"])
    targets = reliable_checkpoint(distinct_flows(flows.select("flow_id", "ts", *key)).join(guessing, "flow_id").groupBy(*key).agg(
        F.count(F.lit(1)).alias("guesses"), F.min("ts").alias("first_guess"), F.max("ts").alias("last_guess")))
    sessions = flows.where(finite("total_backward_packets") > 0).select("flow_id", "ts", *key, finite("total_length_of_bwd_packets").alias("bytes"))
    until = F.timestamp_micros(F.unix_micros("last_guess") + days * 86_400_000_000)
    later = sessions.join(broadcast_if_small(targets, max_broadcast_rows), key).where(
        (F.col("ts") > F.col("first_guess")) & (F.col("ts") <= until)).select(*sessions.columns)
    benign = copies_once(scores.where(F.col("predicted_class") == BENIGN).select("flow_id"), ["flow_id"])
    logins = distinct_flows(later).join(benign, "flow_id").groupBy(*key).agg(
        F.count(F.lit(1)).alias("logins"), F.min("ts").alias("first_login"), F.sum("bytes").alias("bytes"))
    return targets.join(logins, key, "left").select(
        *key, "guesses", "first_guess", "last_guess", F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"), "first_login",
        F.coalesce("bytes", F.lit(0.0)).alias("bytes_back"))


def _shared_bits(a: Column, b: Column) -> Column:
    """How many leading bits two IPv4 numbers share."""
    return F.when(a == b, 32).otherwise(32 - F.length(F.bin(a.bitwiseXOR(b))))


def _size(prefix: Column | str) -> Column:
    """Addresses in a block of this prefix length."""
    return F.pow(F.lit(2.0), 32 - F.col(prefix)).cast("bigint")


def _dotted(number: Column) -> Column:
    return F.concat_ws(".", *[F.shiftright(number, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])


def blocklist(flow_log: DataFrame, scores: DataFrame, widest: int = 24, min_confidence: float = UNSURE_CONFIDENCE) -> DataFrame:
    """Few address blocks that hold all confident attackers and no other source ever seen.

    The nearest harmless neighbours below and above an attacker bound the block around it. So
    sources are ordered only within blocks of the ``widest`` prefix length, which hold 256
    addresses each by default. Attackers in 10.0.0.0/8 are our own hosts: to isolate, one by one.
    """
    flows = distinct_flows(flow_log.select("flow_id", "ts", "src_addr"))
    seen = flows.join(copies_once(scores.select("flow_id", "predicted_class", "confidence"), ["flow_id"]), "flow_id", "left")
    benign = F.col("predicted_class") == BENIGN
    attack = ~benign & (F.col("confidence") >= min_confidence)
    sources = seen.withColumn("addr", ipv4_number("src_addr")).where("addr is not null").groupBy("addr").agg(
        F.count_if(attack).alias("attacks"), F.count_if(benign).alias("benign_flows"), F.max(F.when(attack, F.col("ts"))).alias("last_ts"))
    around = Window.partitionBy(F.shiftright("addr", 32 - widest)).orderBy("addr")
    harmless = F.when(F.col("attacks") == 0, F.col("addr"))
    below = F.last(harmless, ignorenulls=True).over(around.rowsBetween(Window.unboundedPreceding, -1))
    above = F.first(harmless, ignorenulls=True).over(around.rowsBetween(1, Window.unboundedFollowing))
    own = F.shiftright("addr", 24) == 10
    attackers = sources.select("*", below.alias("below"), above.alias("above")).where("attacks > 0").withColumn(
        "action", F.when(own, "isolate").otherwise("block")).withColumn("prefix", F.when(own, 32).otherwise(F.greatest(
            F.lit(widest), *[F.coalesce(_shared_bits(F.col("addr"), F.col(c)) + 1, F.lit(0)) for c in ("below", "above")])))
    blocks = attackers.groupBy("action", "prefix", F.floor(F.col("addr") / _size("prefix")).alias("part")).agg(
        F.min("addr").alias("low"), F.max("addr").alias("high"), F.count(F.lit(1)).alias("attackers"), F.sum("attacks").alias("attacks"),
        F.sum("benign_flows").alias("benign_flows"), F.max("last_ts").alias("last_ts")).withColumn("prefix", _shared_bits(F.col("low"), F.col("high")))
    start = F.col("low") - F.col("low") % _size("prefix")
    return blocks.select(
        F.concat(_dotted(start), F.lit("/"), F.col("prefix").cast("string")).alias("block"), "action", "attackers", "attacks", "benign_flows",
        "last_ts", (F.col("last_ts") + F.expr("INTERVAL 24 HOURS")).alias("expires"))
