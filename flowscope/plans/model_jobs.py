"""Model jobs: feature statistics, the flow and connection detector races, scoring,
importances, what-if rescoring and noise robustness.

Training data is written once to the shared checkpoint folder, so the candidate
fits read a stable, lineage-free input that survives executor loss. Fitted
statistics, class lists and per-class scores are the only things collected.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.catalog import CONNECTION_CATEGORICAL, CONNECTION_FIELDS, FEATURES
from flowscope.functions.labels import connection_family
from flowscope.operators import features as feat
from flowscope.operators import boosting, models
from flowscope.operators.clean import constant_column_report
from flowscope.operators.flows import clean_features, distinct_flows
from flowscope.operators.rules import advisories_column
from flowscope.session import child_dirs, modified, path_exists, reliable_checkpoint, table, work_dir

SEED = 42


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.labelled_flows(table(spark, tables_dir, "flow_log"))


def feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_medians(_labelled(spark, tables_dir))


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.approx_feature_medians(_labelled(spark, tables_dir))


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_scaling(_labelled(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.class_weights(_labelled(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    labelled = _labelled(spark, tables_dir).select("flow_id", "family")
    return feat.stratified_split(labelled, seed, test_share).select("flow_id", "family", "side")


def connection_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.category_index(table(spark, tables_dir, "connection_records"))


# ---------------------------------------------------------------- flow detector


def _candidate_rows(spark: SparkSession, cands: list, n_features: int, classes: list[str]) -> DataFrame:
    best = max(range(len(cands)), key=lambda i: (cands[i].macro_f1, -i))
    rows = [(c.name, float(c.macro_f1), float(c.accuracy), n_features, classes, float(c.train_time_sec), i == best)
            for i, c in enumerate(cands)]
    return spark.createDataFrame(rows, "model_name string, macro_f1 double, accuracy double, n_features int, "
                                       "classes array<string>, train_time_sec double, winner boolean")


def _write_reports(spark: SparkSession, out_dir: str, winner: models.Candidate, test_pred: DataFrame,
                   forest) -> None:
    spark.createDataFrame(winner.per_class, "class string, precision double, recall double, f1 double, support long") \
        .coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out_dir}/per_class_metrics")
    test_pred.groupBy(F.col("truth"), F.col("predicted_class").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")).write.mode("errorifexists").parquet(f"{out_dir}/confusion_matrix")
    if forest is not None:
        imp = forest["importances"]
        spark.createDataFrame(imp, "feature string, importance double, position int").write.mode("errorifexists").parquet(
            f"{out_dir}/feature_importance")


@dataclass
class TrainingSet:
    """Prepared rows (label, weight, features) and the statistics that prepared them."""
    classes: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    prep: PipelineModel
    rows: DataFrame


def prepare_training(train: DataFrame, kept: list[str]) -> TrainingSet:
    """Fill, scale and weigh labelled flows; the rows are cached until unpersisted."""
    classes = sorted(r["family"] for r in train.select("family").distinct().collect())
    medians = {r["feature"]: r["median"] for r in feat.feature_medians(train, kept).collect()}
    stats = feat.scaling_stats(train, medians, kept)
    means = {f: stats[f][0] for f in kept}
    scales = {f: (1.0 if not stats[f][1] else stats[f][1]) for f in kept}
    prep = models.prep_model(kept, medians, means, scales)
    weights = {r["family"]: r["weight"] for r in feat.class_weights(train).collect()}
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    rows = prep.transform(train).select(
        models.class_index_column(classes, "family").alias("label"), F.try_element_at(wmap, F.col("family")).alias("weight"),
        "features").persist()
    return TrainingSet(classes, medians, means, scales, prep, rows)


def train_flow_model(spark: SparkSession, flow_log: DataFrame, out_dir: str, seed: int = SEED,
                     forest_trees: int = 120, forest_depth: int = 30, boost_rounds: int = 80,
                     logistic_iter: int = 300) -> DataFrame:
    """Race forest, boosted trees and logistic regression; save all, mark the best macro-F1."""
    kept = [r["feature"] for r in constant_column_report(flow_log).filter("kept").orderBy("position").collect()]
    labelled = reliable_checkpoint(feat.labelled_flows(flow_log, kept))  # the split reads it several times
    split = reliable_checkpoint(feat.stratified_split(labelled, seed, 0.2))
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    ready = prepare_training(train, kept)
    classes, medians, means, scales, prep, prepped = ready.classes, ready.medians, ready.means, ready.scales, ready.prep, ready.rows
    train_rows = prepped.count()
    cands = models.race({
        "forest": (models.fit_forest, prepped, forest_trees, forest_depth, 2, seed, True),
        "boosted": (boosting.fit_boosted, prepped, len(classes), boost_rounds, 4, 0.1),
        "logistic": (models.fit_logistic, prepped, logistic_iter, True, train_rows)})
    prepped.unpersist()
    test_prepped = prep.transform(test.withColumnRenamed("family", "truth"))
    preds = {}
    for c in cands:
        pred = models.probabilities(test_prepped, c.name, c.model, len(classes)).select(
            "flow_id", "truth", *models.predicted(classes))
        c.macro_f1, c.accuracy, c.per_class = models.evaluate(pred, classes)
        preds[c.name] = pred
    result = _candidate_rows(spark, cands, len(kept), classes)
    winner_i = max(range(len(cands)), key=lambda i: (cands[i].macro_f1, -i))
    winner = cands[winner_i]
    prep.write().save(f"{out_dir}/prep")
    for c in cands:
        models.save_candidate(c, out_dir)
    importances = [(f, v, i + 1) for i, (f, v) in enumerate(zip(kept, models.forest_importances(cands[0].model)))]
    manifest = {
        "classes": classes, "features": kept, "winner": winner.name, "medians": medians, "means": means,
        "scales": scales, "seed": seed,
        "candidates": [{"model_name": c.name, "macro_f1": c.macro_f1, "accuracy": c.accuracy,
                        "train_time_sec": c.train_time_sec} for c in cands],
    }
    models.save_json(spark, f"{out_dir}/manifest", manifest)
    _write_reports(spark, out_dir, winner, preds[winner.name], {"importances": importances})
    result.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/candidates")
    return spark.read.parquet(f"{out_dir}/candidates")


def train_flow_detector(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Race the flow detectors and save them. Without ``out_dir`` the race is saved in a
    new folder of the shared model area of these tables, where the scoring jobs find it."""
    if out_dir is None:
        out_dir = _new_model_dir(spark, "flow-detector", tables_dir) if not params else work_dir(spark, "flow-detector")
    return train_flow_model(spark, table(spark, tables_dir, "flow_log"), out_dir, **params)


def model_area(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """The shared folder for one kind of models of a tables folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, f"{kind}-{digest}", unique=False)


def _new_model_dir(spark: SparkSession, kind: str, tables_dir: str) -> str:
    return f"{model_area(spark, kind, tables_dir)}/{uuid.uuid4().hex[:12]}"


def _saved_model(spark: SparkSession, kind: str, tables_dir: str) -> str | None:
    """The newest completed race in the model area of these tables (one whose candidates were written)."""
    races = child_dirs(spark, model_area(spark, kind, tables_dir))
    done = [(modified(spark, f"{r}/candidates/_SUCCESS"), r) for r in races if path_exists(spark, f"{r}/candidates/_SUCCESS")]
    return max(done)[1] if done else None


def flow_detector(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> models.Detector:
    """Load a saved flow detector; without ``model_dir``, reuse a completed race for these
    tables or run one."""
    if model_dir is None:
        model_dir = _saved_model(spark, "flow-detector", tables_dir)
        if model_dir is None:
            model_dir = _new_model_dir(spark, "flow-detector", tables_dir)
            train_flow_model(spark, table(spark, tables_dir, "flow_log"), model_dir)
    return models.Detector.load(spark, model_dir)


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_flows(table(spark, tables_dir, "flow_log").select("flow_id", *FEATURES))


def score_flows(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Score every distinct flow with the saved detector; write and return the scored table."""
    det = flow_detector(spark, tables_dir, model_dir)
    out_dir = out_dir or work_dir(spark, "scored-flows")
    scored = det.score(_flows(spark, tables_dir), keep=["flow_id"]).select(
        "flow_id", "predicted_class", "confidence", "probabilities")
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored_flows")
    return spark.read.parquet(f"{out_dir}/scored_flows")


def feature_importance(spark: SparkSession, tables_dir: str, model_dir: str | None = None, top: int = 20) -> DataFrame:
    det = flow_detector(spark, tables_dir, model_dir)
    imp = spark.read.parquet(f"{det.path}/feature_importance")
    from pyspark.sql import Window

    order = [F.desc("importance"), F.asc("position")]
    return imp.orderBy(*order).limit(top).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "importance")


def what_if(spark: SparkSession, tables_dir: str, overrides: dict[str, float] | None = None,
            model_dir: str | None = None) -> DataFrame:
    """Score flows as they are and with feature overrides; report class, confidence and severity changes."""
    overrides = {"flow_packets_s": 250000.0} if overrides is None else overrides
    det = flow_detector(spark, tables_dir, model_dir)
    flows = clean_features(_flows(spark, tables_dir))
    known = {k: v for k, v in overrides.items() if k in flows.columns}
    # The second score is taken on the row that already carries the first.
    before = det.score(flows.select("*", *[F.col(f).alias(f"_{f}") for f in FEATURES]), keep=["flow_id", *[f"_{f}" for f in FEATURES]]).select(
        "flow_id", F.col("predicted_class").alias("class_before"), F.col("confidence").alias("confidence_before"),
        *[(F.lit(float(known[f])) if f in known else F.col(f"_{f}")).alias(f) for f in FEATURES],
        (F.lit(float(known["flow_packets_s"])) if "flow_packets_s" in known else F.col("_flow_packets_s")).alias("_rate"))
    after = det.score(before, keep=["flow_id", "class_before", "confidence_before", "_rate"]).select(
        "flow_id", "class_before", "confidence_before", F.col("predicted_class").alias("class_after"),
        F.col("confidence").alias("confidence_after"), "_rate")
    top = F.try_element_at(advisories_column("class_after", "confidence_after", "_rate"), F.lit(1))
    return after.select(
        "flow_id", "class_before", "confidence_before", "class_after", "confidence_after",
        F.coalesce(top["severity"], F.lit("Informational")).alias("severity_after"),
        (F.col("class_before") != F.col("class_after")).alias("changed"))


NOISE_LEVELS = [0, 5, 10, 20, 30, 50]


def noise_robustness(spark: SparkSession, tables_dir: str, seed: int = SEED, levels: list[int] | None = None,
                     model_dir: str | None = None) -> DataFrame:
    """Agreement with the noise-free class and attack share under Gaussian feature noise.

    Noise is Box-Muller from two seeded hashes of (flow, feature, level), so it
    repeats exactly for a seed and never depends on partitioning. Each flow is scored
    as it is, then once per level on rows that carry that first class.
    """
    levels = NOISE_LEVELS if levels is None else levels
    det = flow_detector(spark, tables_dir, model_dir)
    feats = det.features
    flows = clean_features(_flows(spark, tables_dir))
    std_row = flows.agg(*[F.stddev_samp(f).alias(f) for f in feats]).first()
    stds = {f: (std_row[f] if std_row[f] is not None and std_row[f] > 0 else 1.0) for f in feats}
    clean = det.score(flows.select("flow_id", *feats, *[F.col(f).alias(f"_{f}") for f in feats]), keep=["flow_id", *[f"_{f}" for f in feats]])
    noisy = clean.select("flow_id", F.col("predicted_class").alias("base_class"), *[F.col(f"_{f}").alias(f) for f in feats],
                         F.explode(F.array(*[F.lit(int(x)) for x in levels])).alias("noise_pct"))

    def gauss(f: str, i: int) -> F.Column:
        u1 = (F.pmod(F.xxhash64(F.lit(seed), F.col("flow_id"), F.lit(i), F.col("noise_pct"), F.lit(1)), F.lit(1 << 30)) + 1) / float((1 << 30) + 1)
        u2 = F.pmod(F.xxhash64(F.lit(seed), F.col("flow_id"), F.lit(i), F.col("noise_pct"), F.lit(2)), F.lit(1 << 30)) / float(1 << 30)
        return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)

    perturbed = noisy.select("noise_pct", "base_class", *[
        (F.col(f) + gauss(f, i) * (F.col("noise_pct") / 100.0) * F.lit(stds[f])).alias(f) for i, f in enumerate(feats)
    ])
    agg = det.score(perturbed, keep=["noise_pct", "base_class"]).groupBy("noise_pct").agg(
        F.avg((F.col("predicted_class") == F.col("base_class")).cast("double")).alias("agree"),
        F.avg((F.col("predicted_class") != F.lit("BENIGN")).cast("double")).alias("attack"),
    )
    from flowscope.functions.numeric import round_half_up

    return agg.select("noise_pct", round_half_up(100.0 * F.col("agree"), 1).alias("agreement_pct"),
                      round_half_up(100.0 * F.col("attack"), 1).alias("attack_detection_pct")).orderBy("noise_pct")


# ---------------------------------------------------------------- connection detector

CONNECTION_NUMERIC = [n for n, k in CONNECTION_FIELDS if k == "double"]
CONNECTION_FEATURES = [n for n, _ in CONNECTION_FIELDS if n not in ("attack", "level")]


def _connection_frame(records: DataFrame, codes: dict[str, dict[str, int]], train_families: list[str]) -> DataFrame:
    """Encoded connection features: categorical codes (unseen 0), null counters 0; truth family."""
    cols = []
    for name in CONNECTION_FEATURES:
        if name in CONNECTION_CATEGORICAL:
            pairs = [x for v, c in codes[name].items() for x in (F.lit(v), F.lit(float(c)))]
            m = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
            cols.append(F.coalesce(F.try_element_at(m, F.col(name)), F.lit(0.0)).alias(name))
        else:
            cols.append(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name))
    fam = connection_family("attack")
    truth = F.when(fam.isin(train_families), fam).otherwise(F.lit("Normal"))
    return records.select("record_id", "split", truth.alias("truth"), *cols)


def train_connection_model(spark: SparkSession, records: DataFrame, out_dir: str, seed: int = SEED,
                           forest_trees: int = 120, forest_depth: int = 30, logistic_iter: int = 300) -> DataFrame:
    codes: dict[str, dict[str, int]] = {}
    idx = feat.category_index(records).filter("in_train").collect()
    for c in CONNECTION_CATEGORICAL:
        codes[c] = {r["value"]: r["code"] for r in idx if r["column_name"] == c}
    train_raw = records.filter(F.col("split") == "train")
    classes = sorted(r["f"] for r in train_raw.select(connection_family("attack").alias("f")).distinct().collect())
    frame = reliable_checkpoint(_connection_frame(records, codes, classes))
    train = frame.filter(F.col("split") == "train")
    test = frame.filter(F.col("split") == "test")
    stats = feat.scaling_stats(train, {}, CONNECTION_FEATURES)
    means = {f: stats[f][0] for f in CONNECTION_FEATURES}
    scales = {f: (1.0 if not stats[f][1] else stats[f][1]) for f in CONNECTION_FEATURES}
    prep = models.prep_model(CONNECTION_FEATURES, {}, means, scales)
    weights = {r["family"]: r["weight"] for r in feat.class_weights(train, "truth").collect()}
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    n_train = train.count()
    prepped = prep.transform(train).select(
        models.class_index_column(classes, "truth").alias("label"), F.try_element_at(wmap, F.col("truth")).alias("weight"),
        "features").persist()
    cands = models.race({
        "forest": (models.fit_forest, prepped, forest_trees, forest_depth, 1, seed, True),
        "logistic": (models.fit_logistic, prepped, logistic_iter, True, n_train)})
    prepped.unpersist()
    test_prepped = prep.transform(test)
    for c in cands:
        pred = models.probabilities(test_prepped, c.name, c.model, len(classes)).select("truth", *models.predicted(classes))
        c.macro_f1, c.accuracy, c.per_class = models.evaluate(pred, classes)
    result = _candidate_rows(spark, cands, len(CONNECTION_FEATURES), classes)
    winner = cands[max(range(len(cands)), key=lambda i: (cands[i].macro_f1, -i))]
    prep.write().save(f"{out_dir}/prep")
    for c in cands:
        models.save_candidate(c, out_dir)
    models.save_json(spark, f"{out_dir}/manifest", {
        "classes": classes, "features": CONNECTION_FEATURES, "winner": winner.name, "codes": codes,
        "means": means, "scales": scales,
        "candidates": [{"model_name": c.name, "macro_f1": c.macro_f1, "accuracy": c.accuracy} for c in cands],
    })
    spark.createDataFrame(winner.per_class, "class string, precision double, recall double, f1 double, support long") \
        .coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out_dir}/per_class_metrics")
    result.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/candidates")
    return spark.read.parquet(f"{out_dir}/candidates")


def train_connection_detector(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Race the connection detectors and save them (by default where score_connections finds them)."""
    if out_dir is None:
        out_dir = (_new_model_dir(spark, "connection-detector", tables_dir) if not params
                   else work_dir(spark, "connection-detector"))
    return train_connection_model(spark, table(spark, tables_dir, "connection_records"), out_dir, **params)


def connection_detector(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> models.Detector:
    if model_dir is None:
        model_dir = _saved_model(spark, "connection-detector", tables_dir)
        if model_dir is None:
            model_dir = _new_model_dir(spark, "connection-detector", tables_dir)
            train_connection_model(spark, table(spark, tables_dir, "connection_records"), model_dir)
    return models.Detector.load(spark, model_dir)


def score_connections(spark: SparkSession, tables_dir: str, split: str | None = "test", model_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    det = connection_detector(spark, tables_dir, model_dir)
    records = table(spark, tables_dir, "connection_records")
    if split is not None:
        records = records.filter(F.col("split") == F.lit(split))
    frame = _connection_frame(records, det.manifest["codes"], det.classes)
    scored = det.score(frame, keep=["record_id", "truth"]).select(
        "record_id", F.col("truth").alias("true_family"), F.col("predicted_class").alias("predicted_family"),
        "confidence", "probabilities")
    out_dir = out_dir or work_dir(spark, "scored-connections")
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored_connections")
    return spark.read.parquet(f"{out_dir}/scored_connections")


# Reference SQL (DuckDB, tables as views) stating what some of these jobs return.

_FEATURE_LIST_SQL = ", ".join(FEATURES)
_LABELLED_LONG_SQL = """
WITH f AS (SELECT DISTINCT ON (flow_id) * FROM flow_log WHERE raw_label IS NOT NULL),
l AS (SELECT feature, v FROM (SELECT """ + _FEATURE_LIST_SQL + """ FROM f)
      UNPIVOT INCLUDE NULLS (v FOR feature IN (""" + _FEATURE_LIST_SQL + """))),
c AS (SELECT feature, CASE WHEN isfinite(v) THEN v END AS v FROM l)
"""

FEATURE_MEDIANS_SQL = _LABELLED_LONG_SQL + """
SELECT feature, count(v) AS non_missing, count(*) - count(v) AS missing, quantile_cont(v, 0.5) AS median FROM c GROUP BY feature
"""

CLASS_WEIGHTS_SQL = """
WITH f AS (SELECT DISTINCT ON (flow_id) lower(trim(raw_label)) AS x FROM flow_log WHERE raw_label IS NOT NULL),
g AS (SELECT CASE WHEN starts_with(x, 'web attack') THEN 'WebAttack' WHEN contains(x, 'ddos') THEN 'DDoS'
       WHEN contains(x, 'dos') THEN 'DoS' WHEN contains(x, 'scan') THEN 'PortScan'
       WHEN contains(x, 'patator') OR contains(x, 'brute') THEN 'BruteForce' WHEN contains(x, 'bot') THEN 'Botnet'
       WHEN contains(x, 'infiltrat') THEN 'Infiltration' WHEN contains(x, 'heartbleed') THEN 'DoS'
       ELSE 'BENIGN' END AS family, count(*) AS rows FROM f GROUP BY family)
SELECT family, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM g
"""

CONNECTION_CATEGORY_INDEX_SQL = """
WITH l AS (SELECT split, 'protocol_type' AS column_name, protocol_type AS value FROM connection_records
           UNION ALL SELECT split, 'service', service FROM connection_records
           UNION ALL SELECT split, 'flag', flag FROM connection_records),
g AS (SELECT column_name, value, count(*) AS rows, count(*) FILTER (WHERE split = 'train') AS tr FROM l WHERE value IS NOT NULL GROUP BY ALL),
k AS (SELECT column_name, value, (dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code
      FROM g WHERE tr > 0)
SELECT g.column_name, g.value, g.tr > 0 AS in_train, coalesce(k.code, 0) AS code, g.rows FROM g LEFT JOIN k USING (column_name, value)
"""

FEATURE_SCALING_SQL = _LABELLED_LONG_SQL + """
, med AS (SELECT feature, quantile_cont(v, 0.5) AS median FROM c GROUP BY feature),
filled AS (SELECT c.feature, coalesce(c.v, med.median) AS x, med.median FROM c JOIN med USING (feature))
SELECT feature, any_value(median) AS median, avg(x) AS mean, stddev_pop(x) AS std_pop,
       CASE WHEN stddev_pop(x) IS NULL OR stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM filled GROUP BY feature
"""
