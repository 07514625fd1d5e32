"""Cleaning and profiling of landed flow and connection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.catalog import FEATURES
from flowscope.functions.labels import (
    connection_family,
    connection_recognised,
    label_family,
    label_recognised,
)
from flowscope.functions.network import port_number, port_service
from flowscope.functions.numeric import finite, round_half_up
from flowscope.operators.flows import copies_once


def label_family_profile(flow_log: DataFrame) -> DataFrame:
    """Every distinct raw label spelling with its family, recognition flag and row count."""
    return flow_log.groupBy("raw_label").agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_label",
        label_family("raw_label").alias("family"),
        label_recognised("raw_label").alias("recognised"),
        F.col("rows").cast("bigint"),
    )


def connection_family_profile(records: DataFrame) -> DataFrame:
    """Per stored attack name: family, recognition, rows per split, and whether training saw it."""
    per = records.groupBy("attack").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    norm = F.lower(F.trim(F.col("attack")))
    seen = F.sum("train_rows").over(Window.partitionBy(norm)) > 0
    return per.select(
        "attack",
        connection_family("attack").alias("family"),
        connection_recognised("attack").alias("recognised"),
        F.col("train_rows").cast("bigint"),
        F.col("test_rows").cast("bigint"),
        F.when(F.col("attack").isNull(), F.lit(False)).otherwise(seen).alias("seen_in_train"),
    )


def connection_families(records: DataFrame) -> DataFrame:
    return records.select(
        "record_id", "split",
        connection_family("attack").alias("family"),
        connection_recognised("attack").alias("recognised"),
    )


def _long(one_row: DataFrame, features: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<field>_<i>`` columns into one row per feature."""
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                 *[F.col(f"{fld}_{i}").alias(fld) for fld in fields])
        for i, f in enumerate(features)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def constant_column_report(flow_log: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per feature, distinct non-missing values capped at 2 over labelled rows; kept when 2.

    One aggregate of min, max and count per column decides it: two or more
    distinct values exist exactly when min < max.
    """
    features = features or FEATURES
    labelled = flow_log.filter(F.col("raw_label").isNotNull())
    aggs = []
    for i, f in enumerate(features):
        v = finite(F.col(f))
        aggs += [F.min(v).alias(f"lo_{i}"), F.max(v).alias(f"hi_{i}"), F.count(v).alias(f"n_{i}")]
    row = labelled.agg(*aggs)
    long = _long(row, features, ["lo", "hi", "n"])
    distinct = F.when(F.col("n") == 0, 0).when(F.col("lo") < F.col("hi"), 2).otherwise(1)
    return long.select(
        "feature", F.col("position").cast("int"), distinct.cast("int").alias("distinct_values"),
        (distinct == 2).alias("kept"),
    )


def label_profile(flow_log: DataFrame) -> DataFrame:
    """Flows per sensor and family, plus all-sensor totals per family (sensor null)."""
    flows = copies_once(flow_log.select("flow_id", "sensor", "raw_label"), ["flow_id"])
    fam = F.when(F.col("raw_label").isNotNull(), label_family("raw_label"))
    counted = flows.select("sensor", fam.alias("family")).rollup("family", "sensor").agg(
        F.count(F.lit(1)).alias("flows"), F.grouping("family").alias("gf"), F.grouping("sensor").alias("gs")
    ).filter(F.col("gf") == 0)
    share = F.col("flows") / F.sum("flows").over(Window.partitionBy("gs", "sensor"))
    return counted.select(
        F.when(F.col("gs") == 0, F.col("sensor")).alias("sensor"), "family", F.col("flows").cast("bigint"),
        share.alias("share"),
    )


DATA_COLUMNS = [*FEATURES, "raw_label"]


def quality_figures(rows: DataFrame, group: list[str]) -> DataFrame:
    """Missing %, duplicate %, infinite cells and label families per group, as one row each.

    Duplicates are counted by a grouped count over all data columns (map-side
    combined), so no group ever holds its rows in memory.
    """
    missing = sum(
        (F.when(F.col(c).isNull() | F.isnan(F.col(c)), 1).otherwise(0) for c in FEATURES),
        F.when(F.col("raw_label").isNull(), 1).otherwise(0),
    )
    infinite = sum((F.when(F.abs(F.col(c)) == F.lit(float("inf")), 1).otherwise(0) for c in FEATURES), F.lit(0))
    cells = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(missing).alias("missing_cells"),
        F.sum(infinite).alias("infinite_values"),
        F.count_distinct(F.when(F.col("raw_label").isNotNull(), label_family("raw_label"))).alias("distinct_labels"),
    )
    dups = rows.groupBy(*group, *DATA_COLUMNS).agg(F.count(F.lit(1)).alias("c")).groupBy(*group).agg(
        F.sum(F.col("c") - 1).alias("dup_rows"))
    return cells.join(dups, group, "left") if group else attach(cells, dups)


def attach(a: DataFrame, b: DataFrame) -> DataFrame:
    from flowscope.plans.sizing import attach_row

    return attach_row(a, b)


def quality_score_columns() -> list:
    """Score, grade and notes from the figures of quality_figures."""
    rows = F.col("rows")
    n_cols = len(DATA_COLUMNS)
    missing_pct = round_half_up(F.coalesce(F.try_divide(100.0 * F.col("missing_cells"), rows * n_cols), F.lit(0.0)), 2)
    dup_pct = round_half_up(F.coalesce(F.try_divide(100.0 * F.coalesce("dup_rows", F.lit(0)), rows), F.lit(0.0)), 2)
    inf = F.coalesce(F.col("infinite_values"), F.lit(0))
    labels = F.col("distinct_labels")
    label_penalty = F.when(labels == 0, 10).when(labels == 1, 18).when(labels <= 3, 6).otherwise(0)
    raw = (
        F.lit(100.0) - F.least(F.lit(35.0), 1.2 * missing_pct) - F.least(F.lit(20.0), 2.0 * dup_pct)
        - F.least(F.lit(20.0), 0.5 * inf) - label_penalty
    )
    score = F.greatest(F.lit(0), F.least(F.lit(100), F.bround(raw, 0).cast("int")))
    score = F.when(rows > 0, score).otherwise(F.lit(0))
    grade = F.when(rows == 0, "No data").when(score >= 90, "Excellent").when(score >= 75, "Good").when(
        score >= 55, "Review").otherwise("Weak")
    notes = F.array_compact(F.array(
        F.when(missing_pct > 1, F.concat(F.lit("Missing cells at "), missing_pct.cast("string"), F.lit("%"))),
        F.when(dup_pct > 1, F.concat(F.lit("Duplicate rows at "), dup_pct.cast("string"), F.lit("%"))),
        F.when(inf > 0, F.concat(F.lit("Infinite values: "), inf.cast("string"))),
        F.when(labels == 1, F.lit("Only one label family present")),
    ))
    return [
        F.col("rows").cast("bigint").alias("rows"),
        missing_pct.alias("missing_pct"),
        dup_pct.alias("duplicate_pct"),
        inf.cast("bigint").alias("infinite_values"),
        labels.cast("int").alias("distinct_labels"),
        score.cast("int").alias("score"),
        grade.alias("grade"),
        notes.alias("notes"),
    ]


def data_quality(flow_log: DataFrame) -> DataFrame:
    """Quality score per landed file (all rows, repeats too)."""
    figures = quality_figures(flow_log.select("source_file", *DATA_COLUMNS), ["source_file"])
    return figures.select("source_file", *quality_score_columns())


def service_lookup(flow_log: DataFrame) -> DataFrame:
    counts = flow_log.groupBy(port_number("destination_port").alias("port")).agg(F.count(F.lit(1)).alias("flows"))
    return counts.select("port", port_service(F.col("port").cast("double")).alias("service"),
                         F.col("flows").cast("bigint"))

