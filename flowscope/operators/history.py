"""Alert and audit history: idempotent appends and the queries analysts run on them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.functions.severity import defcon_level, threat_raw, threat_score
from flowscope.operators.triage import advisory_reason, recommended_actions

ALERT_KEY = ["run_id", "flow_index", "advisory_pos"]
ALERT_COLUMNS = [
    "run_id", "flow_index", "advisory_pos", "ts_utc", "pred_class", "confidence", "rule_id", "severity", "title",
    "because", "actions_json",
]


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def alert_rows(advised: DataFrame, run_id: str, run_time: dt.datetime, skip_informational: bool = True) -> DataFrame:
    """One alert row per advisory of each flow, keyed by (run_id, flow_index, advisory_pos).

    Times start at the run time and increase with flow_index, then position.
    """
    actions = recommended_actions(F.col("_a.rule_id"), F.col("predicted_class"))
    rows = advised.select(
        "*", F.posexplode("advisories").alias("_pos", "_a")
    )
    if skip_informational:
        rows = rows.filter(F.col("_a.severity") != "Informational")
    from flowscope.operators.sampling import global_order

    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    # ts_utc is the run time plus the alert's place in (flow, position) order, in
    # microseconds, so times increase with flow_index then position.
    ordered = global_order(rows.withColumn("_p1", F.col("_pos") + 1), "flow_id", "_p1")
    start = F.unix_micros(F.lit(run_time).cast("timestamp"))
    return ordered.select(
        F.lit(run_id).alias("run_id"),
        F.col("flow_id").alias("flow_index"),
        F.col("_p1").cast("int").alias("advisory_pos"),
        F.timestamp_micros(start + F.col("_order")).alias("ts_utc"),
        F.col("predicted_class").alias("pred_class"),
        F.col("confidence_raw" if "confidence_raw" in advised.columns else "confidence").alias("confidence"),
        F.col("_a.rule_id").alias("rule_id"),
        F.col("_a.severity").alias("severity"),
        F.col("_a.title").alias("title"),
        advisory_reason(F.col("_a.rule_id")).alias("because"),
        F.to_json(actions).alias("actions_json"),
    )


def append_alerts(alerts: DataFrame, history_path: str, run_id: str | None = None, key: list[str] = ALERT_KEY) -> DataFrame:
    """Append alerts whose key is not yet in the history; return exactly the rows appended.

    The history is partitioned by the UTC date of ts_utc. New rows are found by a
    left anti-join on the alert key, stamped with a fresh append id and written
    in one job (the file commit protocol makes the append all-or-nothing), then
    read back by that id. A rerun of the same run finds every key present and
    appends nothing.
    """
    spark = alerts.sparkSession
    if _path_exists(spark, history_path):
        # A history without alerts has no file to take the columns from.
        existing = spark.read.schema(alerts.schema).parquet(history_path)
        if run_id is not None:  # alerts of one run only need that run's part of the history
            existing = existing.filter(F.col("run_id") == F.lit(run_id))
        fresh = alerts.join(existing.select(*key), key, "left_anti")
    else:
        fresh = alerts
    fresh = fresh.dropDuplicates(key)
    append_id = uuid.uuid4().hex
    stamped = fresh.select(
        *alerts.columns,
        F.lit(append_id).alias("append_id"),
        F.date_from_unix_date(F.floor(F.unix_micros("ts_utc") / F.lit(86400000000)).cast("int")).alias("event_date"),
    )
    stamped.write.mode("append").partitionBy("event_date").parquet(history_path)
    return (
        spark.read.schema(stamped.schema).parquet(history_path)
        .filter(F.col("append_id") == F.lit(append_id))
        .select(*alerts.columns)
    )


def append_audit(spark: SparkSession, audit_path: str, operator_id: str, action_type: str, target: str,
                 details: dict, when: dt.datetime) -> None:
    """Append one operator audit action (a single row built on the driver)."""
    import json

    row = [(uuid.uuid4().int >> 65, when, operator_id, action_type, target, json.dumps(details, sort_keys=True), None)]
    spark.createDataFrame(
        row, "id bigint, ts_utc timestamp, operator_id string, action_type string, target string, details string, source_ip string"
    ).write.mode("append").parquet(audit_path)


def append_audit_once(spark: SparkSession, audit_path: str, operator_id: str, action_type: str, target: str,
                      details: dict, when: dt.datetime) -> None:
    """Append an audit action unless the log already has one of its type for the same target."""
    if _path_exists(spark, audit_path):
        logged = spark.read.parquet(audit_path).filter((F.col("action_type") == action_type) & (F.col("target") == target))
        if not logged.isEmpty():
            return
    append_audit(spark, audit_path, operator_id, action_type, target, details, when)


def _since(df: DataFrame, since) -> DataFrame:
    return df if since is None else df.filter(F.col("ts_utc") > F.lit(since).cast("timestamp"))


def _ranked_top(df: DataFrame, order: list, limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_alerts(alert_history: DataFrame, limit: int = 100, since=None) -> DataFrame:
    cols = ["id", "ts_utc", "run_id", "flow_index", "pred_class", "confidence", "rule_id", "severity", "title",
            "because", "actions_json"]
    top = _ranked_top(_since(alert_history, since), [F.desc("ts_utc"), F.desc("id")], limit)
    return top.select("rank", *cols)


def alert_severity_breakdown(alert_history: DataFrame, since=None) -> DataFrame:
    counts = _since(alert_history, since).groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))
    rank = F.row_number().over(Window.orderBy(F.desc("alerts"), F.asc("severity")))
    return counts.select("severity", F.col("alerts").cast("bigint"), rank.cast("int").alias("rank"))


def alert_history_threat_score(alert_history: DataFrame, since=None) -> DataFrame:
    """Threat score per logged run, dividing by the run's alert count."""
    per_run = _since(alert_history, since).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        *[F.count_if(F.col("severity") == s).alias(s.lower()) for s in ["Critical", "High", "Medium", "Low"]],
    )
    raw = threat_raw(F.col("critical"), F.col("high"), F.col("medium"), F.col("low"), F.col("alerts"))
    return per_run.select(
        "run_id", *[F.col(c).cast("bigint") for c in ["alerts", "critical", "high", "medium", "low"]],
        threat_score(raw).alias("score"), defcon_level(raw).alias("level"),
    )


def audit_recent(audit_actions: DataFrame, limit: int = 100, operator_id: str | None = None) -> DataFrame:
    df = audit_actions if operator_id is None else audit_actions.filter(F.col("operator_id") == F.lit(operator_id))
    top = _ranked_top(df, [F.desc("ts_utc"), F.desc("id")], limit)
    return top.select("rank", "id", "ts_utc", "operator_id", "action_type", "target", "details", "source_ip")


def audit_summary(audit_actions: DataFrame) -> DataFrame:
    """Per action type plus a total row (action_type null), in one rollup pass."""
    return audit_actions.rollup("action_type").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("operator_id").alias("operators"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
        F.grouping("action_type").alias("_g"),
    ).filter((F.col("_g") == 1) | F.col("action_type").isNotNull()).select(
        "action_type", F.col("actions").cast("bigint"), F.col("operators").cast("bigint"), "first_ts", "last_ts"
    )


def split_repeated_alerts(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(each advisory once with its number of copies, the copies with the id of the alert kept).

    Alerts of one run, flow and rule log the same advisory; the earliest one stays. Alerts
    without a flow can't be told apart, so all of them stay.
    """
    key = ["run_id", "flow_index", "rule_id"]
    logged = Window.partitionBy(*key).orderBy("ts_utc", "id")
    known = alerts.filter("flow_index IS NOT NULL").select(
        "*", F.row_number().over(logged).alias("_place"), F.first("id").over(logged).alias("kept_id"),
        (F.count(F.lit(1)).over(Window.partitionBy(*key)) - 1).alias("copies"))
    first = known.filter("_place = 1").select(*alerts.columns, "copies")
    unknown = alerts.filter("flow_index IS NULL").select("*", F.lit(0).cast("bigint").alias("copies"))
    return first.unionByName(unknown), known.filter("_place > 1").drop("_place", "copies")
