"""Jobs that turn a run's attacks into what defenders act on: cases by host, breached logins,
addresses to block, new rules, and a warning when traffic no longer looks as in training."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, DEFAULT_RUN, FEATURES, RULES
from flowscope.operators import hosts, thresholds
from flowscope.plans.run_jobs import ENRICHED_FLOWS_SQL, unlocated
from flowscope.plans.table_jobs import _FAMILY_SQL
from flowscope.session import table, work_dir


def _scores(spark: SparkSession, tables_dir: str, run_id: str) -> DataFrame:
    return table(spark, tables_dir, "detector_scores").where(F.col("run_id") == F.lit(run_id))


def asset_case_board(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Which attacked host comes first, who owns it, and what should be done there?"""
    attacks = unlocated(spark, tables_dir, run_id).where((F.col("predicted_class") != BENIGN) & F.col("dst_addr").isNotNull())
    return hosts.host_cases(attacks, table(spark, tables_dir, "assets"))


def login_breaches(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, days: int = 30) -> DataFrame:
    """Did someone who guessed passwords get in later?"""
    return hosts.login_breaches(table(spark, tables_dir, "flow_log"), _scores(spark, tables_dir, run_id), days)


def blocklist(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, widest: int = 24, out_dir: str | None = None) -> DataFrame:
    """Which addresses can the firewall block without harm to anyone else?

    Writes the table to ``blocks`` and the blocks themselves, one a line, to the text file in ``firewall``.
    """
    out_dir = out_dir or work_dir(spark, "blocklist")
    hosts.blocklist(table(spark, tables_dir, "flow_log"), _scores(spark, tables_dir, run_id), widest).write.parquet(f"{out_dir}/blocks")
    blocks = spark.read.parquet(f"{out_dir}/blocks")
    blocks.where("action = 'block'").select("block").coalesce(1).write.text(f"{out_dir}/firewall")
    return blocks


def feature_drift(spark: SparkSession, tables_dir: str, new_day: dt.date | None = None, limit: float = 0.1) -> DataFrame:
    """Does a sensor's newest day still look like the traffic that the detector learned from?"""
    day = None if new_day is None else (new_day - dt.date(1970, 1, 1)).days
    return thresholds.feature_drift(table(spark, tables_dir, "flow_log"), day, limit)


def rule_suggestions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which single thresholds tell each attack family apart?

    Writes all suggestions to ``suggestions``, and each family's best one to ``rules`` as a rule
    that an analyst can take over into the rule table.
    """
    out_dir = out_dir or work_dir(spark, "rule-suggestions")
    thresholds.rule_suggestions(table(spark, tables_dir, "flow_log")).write.parquet(f"{out_dir}/suggestions")
    found = spark.read.parquet(f"{out_dir}/suggestions")
    severity = F.create_map(*[F.lit(x) for _, _, family, level, _ in RULES if family for x in (family, level)])
    found.where("position = 1").select(
        F.concat(F.lit("SUGGESTED-"), "family").alias("id"), "feature", "op", "value",
        F.concat(F.lit("Likely "), "family").alias("conclusion"), F.element_at(severity, F.col("family")).alias("severity"),
        F.current_timestamp().alias("added")).coalesce(1).write.parquet(f"{out_dir}/rules")
    return found


# Reference SQL (DuckDB, tables as views) stating what these jobs return.

_RUN_SQL = """
WITH s AS (SELECT DISTINCT flow_id, predicted_class, confidence FROM detector_scores WHERE run_id = 'run-20260309-forest'),
f AS (SELECT DISTINCT ON (flow_id) * FROM flow_log)
"""

LOGIN_BREACHES_SQL = _RUN_SQL + """
, x AS (SELECT f.*, predicted_class, trunc(destination_port)::BIGINT AS port FROM f JOIN s USING (flow_id) WHERE isfinite(destination_port)),
g AS (SELECT src_addr, dst_addr, port, count(*) AS guesses, min(ts) AS first_guess, max(ts) AS last_guess FROM x
  WHERE predicted_class = 'BruteForce' GROUP BY ALL)
SELECT g.*, count(x.flow_id) AS logins, min(x.ts) AS first_login,
  coalesce(sum(x.total_length_of_bwd_packets) FILTER (WHERE isfinite(x.total_length_of_bwd_packets)), 0.0) AS bytes_back
FROM g LEFT JOIN x ON x.src_addr = g.src_addr AND x.dst_addr = g.dst_addr AND x.port = g.port AND x.predicted_class = 'BENIGN'
  AND isfinite(x.total_backward_packets) AND x.total_backward_packets > 0 AND x.ts > first_guess AND x.ts <= last_guess + INTERVAL 30 DAY
GROUP BY ALL
"""

#: Tries all nine prefix lengths around every attacker.
BLOCKLIST_SQL = _RUN_SQL + """
, x AS (SELECT list_reduce([p::BIGINT FOR p IN string_split(src_addr, '.')], lambda a, b: a * 256 + b) AS addr, ts,
    coalesce(predicted_class <> 'BENIGN' AND confidence >= 0.55, false) AS attack, coalesce(predicted_class = 'BENIGN', false) AS benign
  FROM f LEFT JOIN s USING (flow_id)),
a AS (SELECT addr, count(*) FILTER (WHERE attack) AS attacks, count(*) FILTER (WHERE benign) AS benign_flows, max(ts) FILTER (WHERE attack) AS last_ts
  FROM x GROUP BY addr),
p AS (SELECT unnest(range(24, 33)) AS prefix),
c AS (SELECT a.addr, min(prefix) AS prefix FROM a CROSS JOIN p WHERE attacks > 0 AND (prefix = 32 OR a.addr >> 24 <> 10)
    AND NOT EXISTS (SELECT 1 FROM a o WHERE o.attacks = 0 AND o.addr >> (32 - prefix) = a.addr >> (32 - prefix)) GROUP BY a.addr),
g AS (SELECT CASE WHEN addr >> 24 = 10 THEN 'isolate' ELSE 'block' END AS action, min(addr) AS low, max(addr) AS high, count(*) AS attackers,
    sum(attacks)::BIGINT AS attacks, sum(benign_flows)::BIGINT AS benign_flows, max(last_ts) AS last_ts
  FROM c JOIN a USING (addr) GROUP BY action, prefix, addr >> (32 - prefix)),
n AS (SELECT *, (SELECT max(q) FROM range(0, 33) r(q) WHERE low >> (32 - q) = high >> (32 - q)) AS bits FROM g),
b AS (SELECT *, (low >> (32 - bits)) << (32 - bits) AS start FROM n)
SELECT concat(start >> 24, '.', (start >> 16) & 255, '.', (start >> 8) & 255, '.', start & 255, '/', bits) AS block, action, attackers, attacks,
  benign_flows, last_ts, last_ts + INTERVAL 24 HOUR AS expires FROM b
"""

ASSET_CASE_BOARD_SQL = ENRICHED_FLOWS_SQL + """
, hits AS (SELECT e.predicted_class, e.severity, e.top_rule_id, f.dst_addr FROM enriched e
  JOIN (SELECT DISTINCT flow_id, dst_addr FROM flow_log) f USING (flow_id) WHERE e.predicted_class <> 'BENIGN'),
tops AS (SELECT DISTINCT ON (dst_addr, predicted_class) dst_addr, predicted_class, top_rule_id
  FROM (SELECT dst_addr, predicted_class, top_rule_id, count(*) AS n FROM hits GROUP BY ALL) ORDER BY dst_addr, predicted_class, n DESC, top_rule_id),
cases AS (SELECT dst_addr, predicted_class, count(*) AS events, count(*) FILTER (WHERE severity = 'Critical') AS critical,
    count(*) FILTER (WHERE severity = 'High') AS high, count(*) FILTER (WHERE severity = 'Medium') AS medium FROM hits GROUP BY ALL),
latest AS (SELECT DISTINCT ON (addr) * FROM assets ORDER BY addr, recorded_at DESC, asset_id DESC),
owned AS (SELECT cases.*, tops.top_rule_id, asset_id, host_name, owner, CASE lower(trim(criticality)) WHEN 'critical' THEN 'Critical' WHEN 'high' THEN 'High'
    WHEN 'low' THEN 'Low' ELSE 'Medium' END AS criticality FROM cases JOIN tops USING (dst_addr, predicted_class) LEFT JOIN latest ON latest.addr = dst_addr),
owned_risk AS (SELECT *, round((critical + 0.55 * high + 0.20 * medium)
    * CASE criticality WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 ELSE 1 END, 2)::DOUBLE AS risk FROM owned)
SELECT *, (row_number() OVER (ORDER BY risk DESC, events DESC, dst_addr, predicted_class))::INT AS position FROM owned_risk
"""

_LONG_SQL = """(SELECT {keep}, feature, CASE WHEN isfinite(x) THEN x END AS v
  FROM f UNPIVOT INCLUDE NULLS (x FOR feature IN (""" + ", ".join(FEATURES) + """)))"""

FEATURE_DRIFT_SQL = """
WITH f AS (SELECT DISTINCT ON (flow_id) *, ts::DATE = (SELECT max(ts::DATE) FROM flow_log) AS new FROM flow_log),
l AS """ + _LONG_SQL.format(keep="sensor, new") + """,
g AS (SELECT sensor, feature, count(*) FILTER (WHERE NOT new) AS base_flows, count(*) FILTER (WHERE new) AS new_flows,
    count(v) FILTER (WHERE NOT new) AS b, count(v) FILTER (WHERE new) AS n FROM l GROUP BY ALL),
c AS (SELECT sensor, feature, count(*) FILTER (WHERE NOT new) OVER w AS cb, count(*) FILTER (WHERE new) OVER w AS cn FROM l WHERE v IS NOT NULL
  WINDOW w AS (PARTITION BY sensor, feature ORDER BY v RANGE UNBOUNDED PRECEDING)),
d AS (SELECT sensor, feature, CASE WHEN any_value(b) > 0 AND any_value(n) > 0 THEN max(abs(cb / b - cn / n)) END AS distance
  FROM c JOIN g USING (sensor, feature) GROUP BY ALL),
r AS (SELECT sensor, feature, base_flows, new_flows, 1 - b / base_flows AS base_missing, 1 - n / new_flows AS new_missing, distance
  FROM g LEFT JOIN d USING (sensor, feature) WHERE base_flows > 0 AND new_flows > 0)
SELECT *, greatest(coalesce(distance, 0), abs(base_missing - new_missing)) >= 0.1 - 1e-9 AS drifted FROM r
"""

RULE_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (flow_id) *, """ + _FAMILY_SQL.format(x="lower(trim(raw_label))") + """ AS family FROM flow_log WHERE raw_label IS NOT NULL),
l AS """ + _LONG_SQL.format(keep="family") + """,
n AS (SELECT family, count(*) AS flows FROM f WHERE family <> 'BENIGN' GROUP BY family),
k AS (SELECT n.family, flows, feature, v, l.family = n.family AS hit FROM l CROSS JOIN n WHERE v IS NOT NULL),
c AS (SELECT DISTINCT family, flows, feature, v AS value, unnest([
    {'op': '>=', 'matches': count(*) OVER up, 'hits': count(*) FILTER (WHERE hit) OVER up},
    {'op': '<=', 'matches': count(*) OVER down, 'hits': count(*) FILTER (WHERE hit) OVER down}], recursive := true),
    count(*) FILTER (WHERE hit) OVER (PARTITION BY family, feature) AS own FROM k
  WINDOW up AS (PARTITION BY family, feature ORDER BY v DESC RANGE UNBOUNDED PRECEDING),
    down AS (PARTITION BY family, feature ORDER BY v RANGE UNBOUNDED PRECEDING)),
b AS (SELECT DISTINCT ON (family, feature) family, feature, op, value, matches, hits, hits / matches AS precision, hits / flows AS recall,
    2 * hits / (matches + flows) AS f1 FROM c WHERE own > 0 ORDER BY family, feature, f1 DESC, matches, op DESC)
SELECT *, (row_number() OVER (PARTITION BY family ORDER BY f1 DESC, feature))::INT AS position FROM b
"""
