"""Jobs over the alert and audit logs, the idempotent alert append, and alert exports."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.catalog import DEFAULT_RUN
from flowscope.operators import export, history
from flowscope.operators.enrich import ENRICHED_COLUMNS
from flowscope.plans.run_jobs import advised, enriched
from flowscope.session import table, work_dir

PRODUCER = "flowscope"
PRODUCER_VERSION = "1.0"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def recent_alerts(spark: SparkSession, tables_dir: str, limit: int = 100, since=None) -> DataFrame:
    return history.recent_alerts(table(spark, tables_dir, "alert_history"), limit, since)


def alert_severity_breakdown(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    return history.alert_severity_breakdown(table(spark, tables_dir, "alert_history"), since)


def alert_history_threat_score(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    return history.alert_history_threat_score(table(spark, tables_dir, "alert_history"), since)


def audit_recent(spark: SparkSession, tables_dir: str, limit: int = 100, operator_id: str | None = None) -> DataFrame:
    return history.audit_recent(table(spark, tables_dir, "audit_actions"), limit, operator_id)


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.audit_summary(table(spark, tables_dir, "audit_actions"))


def alert_append(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, history_path: str | None = None,
                 run_time: dt.datetime | None = None, skip_informational: bool = True) -> DataFrame:
    """Append the run's advisories to the alert history once; return the rows this call appended.

    Without a ``history_path``, all calls for one tables folder share a history in the working folder.
    """
    shared = f"alert-history-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"
    history_path = history_path or work_dir(spark, shared, unique=False) + "/alert_history"
    alerts = history.alert_rows(advised(spark, tables_dir, run_id), run_id, run_time or _now(), skip_informational)
    return history.append_alerts(alerts, history_path, run_id)


def export_stix(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None,
                include_benign: bool = False, producer: str = PRODUCER, export_time: dt.datetime | None = None,
                bundle_objects: int = 3000) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "export-stix")
    objects = export.stix_objects(enriched(spark, tables_dir, run_id), run_id, producer, export_time or _now(),
                                  include_benign)
    path = f"{out_dir}/objects"
    objects.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    export.write_stix_bundles(written, f"{out_dir}/bundles", run_id, bundle_objects)
    return written.select("flow_id", "type", "id", "ref", "pattern", "phase_name", "labels")


def export_cef(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None,
               vendor: str = "Flowscope", product: str = "Flow Detector", version: str = PRODUCER_VERSION,
               include_benign: bool = False) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "export-cef")
    lines = export.cef_lines(enriched(spark, tables_dir, run_id), vendor, product, version, include_benign)
    lines.write.mode("errorifexists").parquet(f"{out_dir}/lines")
    written = spark.read.parquet(f"{out_dir}/lines")
    written.select(F.col("line").alias("value")).write.mode("errorifexists").text(f"{out_dir}/cef")
    return written


def export_syslog(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None,
                  hostname: str = "flowscope-01", app_name: str = "flowscope", export_time: dt.datetime | None = None,
                  include_benign: bool = False) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "export-syslog")
    lines = export.syslog_lines(enriched(spark, tables_dir, run_id), hostname, app_name, export_time or _now(),
                                include_benign)
    lines.write.mode("errorifexists").parquet(f"{out_dir}/lines")
    written = spark.read.parquet(f"{out_dir}/lines")
    written.select(F.col("line").alias("value")).write.mode("errorifexists").text(f"{out_dir}/syslog")
    return written


def export_json(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None,
                include_benign: bool = False, producer: str = PRODUCER, version: str = PRODUCER_VERSION,
                export_time: dt.datetime | None = None) -> DataFrame:
    """Write enriched attack records as JSON Lines plus a one-row manifest; return the records read back."""
    out_dir = out_dir or work_dir(spark, "export-json")
    rows = export.attack_rows(enriched(spark, tables_dir, run_id), include_benign).select(*ENRICHED_COLUMNS)
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{out_dir}/alerts")
    schema = rows.schema
    records = spark.read.schema(schema).json(f"{out_dir}/alerts")
    manifest = records.agg(F.count(F.lit(1)).alias("alert_count")).select(
        F.lit(producer).alias("producer"), F.lit(version).alias("version"),
        F.lit(export_time or _now()).cast("timestamp").alias("exported_at"), F.col("alert_count").cast("bigint"))
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/manifest")
    return records.select(*export.JSON_COLUMNS)


# Reference SQL (DuckDB, tables as views) stating what some of these jobs return.

ALERT_SEVERITY_BREAKDOWN_SQL = """
SELECT severity, count(*) AS alerts, row_number() OVER (ORDER BY count(*) DESC, severity)::INT AS rank
FROM alert_history GROUP BY severity
"""

ALERT_HISTORY_THREAT_SCORE_SQL = """
WITH c AS (SELECT run_id, count(*) AS alerts, count(*) FILTER (WHERE severity = 'Critical') AS critical,
  count(*) FILTER (WHERE severity = 'High') AS high, count(*) FILTER (WHERE severity = 'Medium') AS medium,
  count(*) FILTER (WHERE severity = 'Low') AS low FROM alert_history GROUP BY run_id),
r AS (SELECT *, least(100.0, greatest(0.0, 100.0 * (critical + 0.55 * high + 0.20 * medium + 0.05 * low) / alerts)) AS raw FROM c)
SELECT run_id, alerts, critical, high, medium, low, floor(raw * 10 + 0.5) / 10 AS score,
  CASE WHEN raw >= 85 THEN 'DEFCON 1' WHEN raw >= 60 THEN 'DEFCON 2' WHEN raw >= 40 THEN 'DEFCON 3'
       WHEN raw >= 20 THEN 'DEFCON 4' ELSE 'DEFCON 5' END AS level
FROM r
"""

AUDIT_SUMMARY_SQL = """
SELECT action_type, count(*) AS actions, count(DISTINCT operator_id) AS operators, min(ts_utc) AS first_ts,
       max(ts_utc) AS last_ts
FROM audit_actions GROUP BY ROLLUP (action_type)
"""

RECENT_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY ts_utc DESC, id DESC)::INT AS rank, * FROM alert_history ORDER BY rank LIMIT 100
"""

AUDIT_RECENT_SQL = """
SELECT row_number() OVER (ORDER BY ts_utc DESC, id DESC)::INT AS rank, * FROM audit_actions ORDER BY rank LIMIT 100
"""
