"""Jobs that follow sources, sensors, detectors and the alert log through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.catalog import BENIGN, DEFAULT_RUN
from flowscope.operators import activity, history, risk
from flowscope.operators.flows import run_scores
from flowscope.plans.run_jobs import unlocated
from flowscope.session import table, work_dir


def port_sweeps(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, min_targets: int = 20) -> DataFrame:
    """Which sources probed many ports or hosts within an hour, and did the detector see it?"""
    scores = run_scores(table(spark, tables_dir, "detector_scores"), run_id)
    return activity.port_sweeps(table(spark, tables_dir, "flow_log"), scores, min_targets)


def sensor_hourly_anomaly(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, window_hours: int = 24,
                          factor: float = 3.0) -> DataFrame:
    """In which hours did a sensor see far more flows or attacks than in the hours before?"""
    scores = run_scores(table(spark, tables_dir, "detector_scores"), run_id)
    return activity.sensor_hours(table(spark, tables_dir, "flow_log"), scores, window_hours, factor)


def attacker_campaigns(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, gap_minutes: int = 60) -> DataFrame:
    """How far did each attacking source get along the kill chain before it paused?"""
    attacks = unlocated(spark, tables_dir, run_id).filter((F.col("predicted_class") != BENIGN) & F.col("ts").isNotNull())
    return activity.attacker_campaigns(attacks, gap_minutes)


def run_drift(spark: SparkSession, tables_dir: str, base_run: str = DEFAULT_RUN, new_run: str = "run-20260309-logit",
              share_limit: float = 0.05, confidence_limit: float = 0.10) -> DataFrame:
    """Does a new scoring run name other classes, or name them less surely, than an earlier one?"""
    scores = table(spark, tables_dir, "detector_scores")
    return risk.run_drift(run_scores(scores, base_run), run_scores(scores, new_run), share_limit, confidence_limit)


def alert_history_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the alert history with each advisory once, and its copies to a quarantine beside it."""
    out_dir = out_dir or work_dir(spark, "alert-history-repair")
    repaired, copies = history.split_repeated_alerts(table(spark, tables_dir, "alert_history"))
    copies.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    repaired.write.mode("errorifexists").parquet(f"{out_dir}/alert_history")
    return spark.read.parquet(f"{out_dir}/alert_history")


# Reference SQL (DuckDB, tables as views) stating what these jobs return.

PORT_SWEEPS_SQL = """
WITH f AS (SELECT DISTINCT flow_id, src_addr, dst_addr, date_trunc('hour', ts) AS hour,
    CAST(trunc(destination_port) AS BIGINT) AS port FROM flow_log WHERE isfinite(destination_port)),
s AS (SELECT DISTINCT flow_id, predicted_class FROM detector_scores WHERE run_id = 'run-20260309-forest'),
g AS (SELECT src_addr, hour, count(*) AS flows, count(DISTINCT (dst_addr, port)) AS targets,
    count(DISTINCT dst_addr) AS hosts, count(DISTINCT port) AS ports,
    count(*) FILTER (WHERE predicted_class = 'PortScan') AS flagged
  FROM f LEFT JOIN s USING (flow_id) GROUP BY src_addr, hour)
SELECT src_addr, hour, flows, targets, hosts, ports,
  CASE WHEN hosts = 1 THEN 'vertical' WHEN ports = 1 THEN 'horizontal' ELSE 'mixed' END AS kind, flagged,
  flagged = 0 AS missed FROM g WHERE targets >= 20
"""

SENSOR_HOURLY_ANOMALY_SQL = """
WITH f AS (SELECT DISTINCT flow_id, sensor, date_trunc('hour', ts) AS hour FROM flow_log),
a AS (SELECT DISTINCT flow_id FROM detector_scores WHERE run_id = 'run-20260309-forest' AND predicted_class <> 'BENIGN'),
c AS (SELECT sensor, hour, count(*) AS flows, count(a.flow_id) AS attacks FROM f LEFT JOIN a USING (flow_id) GROUP BY ALL),
h AS (SELECT sensor, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c GROUP BY sensor),
e AS (SELECT sensor, hour, coalesce(flows, 0) AS flows, coalesce(attacks, 0) AS attacks FROM h LEFT JOIN c USING (sensor, hour)),
m AS (SELECT *, median(flows) OVER w AS flows_median, median(attacks) OVER w AS attacks_median FROM e
  WINDOW w AS (PARTITION BY sensor ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT *, flows_median IS NOT NULL AND flows >= 3 * greatest(flows_median, 1) AS flows_burst,
  attacks_median IS NOT NULL AND attacks >= 3 * greatest(attacks_median, 1) AS attacks_burst FROM m
"""

RUN_DRIFT_SQL = """
WITH p AS (SELECT DISTINCT b.flow_id, b.predicted_class AS bc, n.predicted_class AS nc, b.confidence AS bf, n.confidence AS nf
  FROM detector_scores b JOIN detector_scores n USING (flow_id)
  WHERE b.run_id = 'run-20260309-forest' AND n.run_id = 'run-20260309-logit'),
k AS (SELECT bc AS class FROM p UNION SELECT nc FROM p UNION SELECT 'ALL' FROM p),
g AS (SELECT class, count(*) FILTER (WHERE class IN ('ALL', bc)) AS base_flows,
    count(*) FILTER (WHERE class IN ('ALL', nc)) AS new_flows,
    count(*) FILTER (WHERE bc = nc AND class IN ('ALL', bc)) AS kept, count(*) AS pairs,
    median(bf) FILTER (WHERE class IN ('ALL', bc)) AS base_confidence,
    median(nf) FILTER (WHERE class IN ('ALL', nc)) AS new_confidence FROM k CROSS JOIN p GROUP BY class),
d AS (SELECT *, (new_flows - base_flows) / pairs AS share_shift, new_confidence - base_confidence AS confidence_shift FROM g),
x AS (SELECT *, abs(share_shift) >= 0.05 - 1e-9 OR coalesce(abs(confidence_shift) >= 0.10 - 1e-9, false) AS own FROM d)
SELECT class, base_flows, new_flows, kept, share_shift, base_confidence, new_confidence, confidence_shift,
  own OR (class = 'ALL' AND bool_or(own) OVER ()) AS drifted FROM x
"""

ALERT_HISTORY_REPAIR_SQL = """
SELECT *, 0 AS copies FROM alert_history WHERE flow_index IS NULL
UNION ALL
SELECT * EXCLUDE (place) FROM (
  SELECT *, count(*) OVER (PARTITION BY run_id, flow_index, rule_id) - 1 AS copies,
    row_number() OVER (PARTITION BY run_id, flow_index, rule_id ORDER BY ts_utc, id) AS place
  FROM alert_history WHERE flow_index IS NOT NULL) WHERE place = 1
"""
