"""Training, evaluation, registration and scoring of the order-channel model.

Runs are recorded in two tables of the store: ``model_registry`` (one row per
saved model, with its input schema and vocabulary) and ``run_metrics`` (one
row per run and metric). Nothing gates on quality: the model is saved before
it is measured.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeline import schemas as S
from spokeline.operators import features as FE
from spokeline.operators import forest as FO
from spokeline.operators.metrics import confusion_metrics, roc_auc
from spokeline.plans.features import FEATURE_COLUMNS, feature_vocabulary
from spokeline.sources.tables import TableStore

# Experiment and registered model names under which runs are recorded.
EXPERIMENT = "MyExp"
MODEL_NAME = "RandomForestModel"
METRIC_NAMES = ["F1_score", "Recall", "Precision", "ROC_AUC"]

RUN_METRICS_SCHEMA = ("experiment string, run_id string, run_ts timestamp_ntz, model_name string, "
                      "model_path string, metric string, value double")
REGISTRY_SCHEMA = ("model_name string, run_id string, run_ts timestamp_ntz, model_path string, "
                   "input_schema string, vocabulary string, medians string")


def with_split(features: DataFrame, key: str = "transaction_id", test_fraction: float = 0.4,
               seed: int = 0) -> DataFrame:
    """Feature rows flagged ``is_test`` by the seeded exact-size split on ``key``."""
    return FE.split_flag(features, key, test_fraction, seed)


def fit_model(features: DataFrame, train: DataFrame, spec: FO.ForestSpec = FO.ForestSpec()):
    """Fit the forest on ``train``; vocabulary and medians come from all feature rows."""
    vocabulary = feature_vocabulary(features)
    medians = FE.lower_medians(features, S.NUMERIC_FEATURES)
    model = FO.fit_forest(train, S.NUMERIC_FEATURES, vocabulary, medians, S.LABEL, spec)
    return model, vocabulary, medians


def save_model(store: TableStore, model: PipelineModel, features: DataFrame,
               vocabulary: dict, medians: dict, run_id: str, run_ts: dt.datetime) -> str:
    """Save the pipeline under the model name and register it with its input schema."""
    path = f"{store.root}/models/{MODEL_NAME}/{run_id}"
    model.write().save(path)
    spark = features.sparkSession
    input_schema = features.select(*FEATURE_COLUMNS).drop(S.LABEL).schema.json()
    row = [(MODEL_NAME, run_id, run_ts, path, input_schema, json.dumps(vocabulary),
            json.dumps(medians))]
    store.ensure("model_registry", spark.createDataFrame([], REGISTRY_SCHEMA).schema)
    store.append("model_registry", spark.createDataFrame(row, REGISTRY_SCHEMA))
    return path


def evaluate(scored: DataFrame, label: str = S.LABEL) -> dict[str, float]:
    """F1, recall, precision and exact ROC AUC of scored rows (scored once)."""
    scored = scored.select(label, "prediction", "probability").persist()
    c = confusion_metrics(scored, label, "prediction").collect()[0]
    auc = roc_auc(scored, label, "probability").collect()[0]["roc_auc"]
    scored.unpersist()
    return {"F1_score": c["f1"], "Recall": c["recall"], "Precision": c["precision"],
            "ROC_AUC": auc}


def record_metrics(store: TableStore, run_id: str, run_ts: dt.datetime, model_path: str, metrics: dict[str, float]) -> None:
    """Append a run's metrics to ``run_metrics``."""
    rows = [(EXPERIMENT, run_id, run_ts, MODEL_NAME, model_path, name, value) for name, value in metrics.items()]
    frame = store.spark.createDataFrame(rows, RUN_METRICS_SCHEMA)
    store.ensure("run_metrics", frame.schema)
    store.append("run_metrics", frame)


def train_and_evaluate(store: TableStore, features: DataFrame, test_fraction: float = 0.4,
                       seed: int = 0, spec: FO.ForestSpec = FO.ForestSpec()) -> dict:
    """Split, fit, save, register and measure one run; metrics are appended to
    ``run_metrics``. Returns the run record with its metrics."""
    run_ts = dt.datetime.now()
    run_id = uuid.uuid4().hex
    split = with_split(features, "transaction_id", test_fraction, seed).persist()
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    # The kept rows are all feature rows, so the input isn't read again for its categories and medians.
    model, vocabulary, medians = fit_model(split, train, spec)
    path = save_model(store, model, features, vocabulary, medians, run_id, run_ts)
    metrics = evaluate(FO.score(model, test, ["transaction_id", S.LABEL]))
    split.unpersist()
    record_metrics(store, run_id, run_ts, path, {m: metrics[m] for m in METRIC_NAMES})
    return {"run_id": run_id, "run_ts": run_ts, "model_path": path, "metrics": metrics,
            "vocabulary": vocabulary, "medians": medians, "model": model}


def tune_forest(store: TableStore, features: DataFrame, depths: tuple[int, ...] = (5, 10, 15),
                folds: int = 3, seed: int = 0) -> DataFrame:
    """Choose the forest's depth by cross-validation over whole customers.

    ``features`` are feature rows with ``customer_id``. Two fifths of the customers are
    held out; the others fall into folds by a seeded hash. The depth with the highest
    mean ROC AUC over the folds (the smaller on a tie) is fitted on all training rows,
    measured on the customers held out, and saved as the newest model. Returns each
    depth's ``mean_auc``, whether it was ``chosen``, and its ``test_auc``.
    """
    spark, vocabulary = features.sparkSession, feature_vocabulary(features)
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "customer_id"), F.lit(folds))
    split = with_split(features, "customer_id", seed=seed).withColumn("fold", fold).persist()
    train = split.where(~F.col("is_test"))

    def fit(rows: DataFrame, depths: list[int]) -> tuple[list[PipelineModel], dict]:
        medians = FE.lower_medians(rows, S.NUMERIC_FEATURES)
        return FO.fit_forests(rows, S.NUMERIC_FEATURES, vocabulary, medians, S.LABEL,
                              [FO.ForestSpec(max_depth=depth) for depth in depths]), medians

    def auc(model: PipelineModel, rows: DataFrame) -> float | None:
        return roc_auc(FO.score(model, rows, [S.LABEL]), S.LABEL, "probability").first()[0]

    found = {depth: [] for depth in sorted(depths)}
    for k in range(folds):
        models, _ = fit(train.where(F.col("fold") != k), list(found))
        for depth, model in zip(found, models):
            found[depth].append(auc(model, train.where(F.col("fold") == k)))
    means = {}
    for depth, aucs in found.items():
        known = [a for a in aucs if a is not None]  # a fold may hold one class only
        means[depth] = sum(known) / len(known) if known else 0.0
    chosen = max(sorted(depths), key=means.get)
    (model,), medians = fit(train, [chosen])
    test_auc = auc(model, split.where("is_test"))
    split.unpersist()
    runs = {depth: (uuid.uuid4().hex, dt.datetime.now()) for depth in sorted(depths, key=lambda d: d == chosen)}
    path = save_model(store, model, features, vocabulary, medians, *runs[chosen])
    rows = [(EXPERIMENT, *runs[d], MODEL_NAME, path if d == chosen else None, "CV_ROC_AUC", means[d]) for d in runs]
    rows.append((EXPERIMENT, *runs[chosen], MODEL_NAME, path, "ROC_AUC", test_auc))
    store.ensure("run_metrics", spark.createDataFrame([], RUN_METRICS_SCHEMA).schema)
    store.append("run_metrics", spark.createDataFrame(rows, RUN_METRICS_SCHEMA))
    return spark.createDataFrame([(d, means[d], d == chosen, test_auc if d == chosen else None) for d in sorted(depths)],
                                 "max_depth int, mean_auc double, chosen boolean, test_auc double")


def newest_run(store: TableStore) -> dict:
    """The run with the latest run time in ``run_metrics`` and its registry entry."""
    runs = store.read("run_metrics")
    latest = runs.agg(F.max_by(F.struct("run_id", "model_path"), "run_ts").alias("r")).collect()[0]["r"]
    if latest is None:
        raise LookupError("no model has been trained yet")
    reg = (store.read("model_registry").where(F.col("run_id") == latest["run_id"])
           .select("vocabulary", "input_schema").collect()[0])
    return {"run_id": latest["run_id"], "model_path": latest["model_path"],
            "vocabulary": json.loads(reg["vocabulary"]), "input_schema": reg["input_schema"]}


def load_newest_model(store: TableStore) -> tuple[dict, PipelineModel]:
    run = newest_run(store)
    return run, PipelineModel.load(run["model_path"])


def checked_input(features: DataFrame, run: dict) -> DataFrame:
    """``features``, once they have every column that the run's model was saved with, in its
    type. Further columns are allowed."""
    own = {f.name: f.dataType for f in features.schema.fields}
    wrong = [f"{f.name} is missing" if f.name not in own else
             f"{f.name} is {own[f.name].simpleString()}, not {f.dataType.simpleString()}"
             for f in StructType.fromJson(json.loads(run["input_schema"])).fields if own.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"rows don't fit the model saved by run {run['run_id']}: {'; '.join(wrong)}")
    return features


def predictions_table(model: PipelineModel, features: DataFrame,
                      vocabulary: dict[str, list[str]]) -> DataFrame:
    """Every feature unchanged (category columns as indicator maps of the saved
    vocabulary), the label dropped, and the predicted class last as ``online_order``."""
    scored = FE.one_hot(FO.score(model, features, FEATURE_COLUMNS), vocabulary)
    return scored.select("transaction_id", *S.NUMERIC_FEATURES, *S.CATEGORY_FEATURES,
                         F.col("prediction").cast("int").alias(S.LABEL))


def batch_score(store: TableStore, features: DataFrame) -> DataFrame:
    """Score every feature row with the newest saved model and replace
    ``ml_data_predicted``; returns the stored table."""
    run, model = load_newest_model(store)
    store.replace("ml_data_predicted", predictions_table(model, checked_input(features, run), run["vocabulary"]))
    return store.read("ml_data_predicted")
