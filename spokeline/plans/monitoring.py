"""Watching the order-channel model: drift of its input, and replacement by a better one."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.functions.util import zoneless
from spokeline.operators import features as FE
from spokeline.operators import forest as FO
from spokeline.operators.metrics import roc_auc
from spokeline.plans import training as T
from spokeline.plans.features import FEATURE_COLUMNS, feature_vocabulary
from spokeline.session import ship_package
from spokeline.sources.tables import TableStore

SERVING = "serving_model"


def _drift(counts: pd.DataFrame) -> pd.DataFrame:
    """Distances of one feature from its counts per delivery and value."""
    times, row = np.unique(counts["extracted_at"], return_inverse=True)
    is_text = counts["text"].notna().any()
    values = counts["text"] if is_text else counts["number"]
    code = pd.factorize(values, sort=True)[0]
    grid = np.zeros((len(times), code.max() + 1), np.int64)
    np.add.at(grid, (row[code >= 0], code[code >= 0]), counts["count"].to_numpy()[code >= 0])
    rows = np.bincount(row, weights=counts["count"], minlength=len(times)).astype(np.int64)
    found, earlier = [], np.zeros(grid.shape[1], np.int64)
    for i, own in enumerate(grid):
        distance = None
        if own.sum() and earlier.sum():
            apart = own / own.sum() - earlier / earlier.sum()
            distance = float(np.abs(apart).sum() / 2 if is_text else np.abs(np.cumsum(apart)).max())
        if i:
            found.append((times[i], counts["feature"].iloc[0], rows[i], 1 - own.sum() / rows[i], distance))
        earlier += own
    return pd.DataFrame(found, columns=["extracted_at", "feature", "rows", "null_share", "distance"])


def feature_drift(features: DataFrame) -> DataFrame:
    """How far each delivery's feature rows differ from those of all earlier deliveries.

    ``features`` are feature rows with their delivery, ``extracted_at``. For numbers ``distance`` is the
    largest difference between the shares of values up to any point; for text half the sum of
    the differences of all shares. It is NULL if either side has no value. A task holds one
    feature's counts, which are as many as it has values in each delivery, not as rows.
    """
    ship_package(features.sparkSession)
    kinds = dict(features.dtypes)
    names = [c for c in FEATURE_COLUMNS if c != "transaction_id"]
    pairs = [F.struct(F.lit(c).alias("feature"),
                      (F.lit(None) if kinds[c] == "string" else F.col(c)).cast("double").alias("number"),
                      (F.col(c) if kinds[c] == "string" else F.lit(None)).cast("string").alias("text")) for c in names]
    counts = features.select("extracted_at", F.explode(F.array(*pairs)).alias("f")).groupBy(
        "extracted_at", "f.feature", "f.number", "f.text").count()
    return counts.groupBy("feature").applyInPandas(
        _drift, "extracted_at timestamp_ntz, feature string, rows long, null_share double, distance double")


def promote_retrained_model(store: TableStore, features: DataFrame, spec: FO.ForestSpec = FO.ForestSpec()) -> DataFrame:
    """Let a model that learned from the latest delivery serve if it predicts that delivery better.

    ``features`` are feature rows with ``extracted_at``. The champion is fitted on the training rows of
    all earlier deliveries, the challenger on all training rows, and both are measured on the
    latest delivery's test rows. Both are saved and recorded, and ``serving_model`` gets a row that
    names the winner; the champion wins a tie. With one delivery there is only a challenger.
    """
    spark = store.spark
    latest = features.agg(F.max("extracted_at")).first()[0]
    vocabulary = feature_vocabulary(features)
    split = T.with_split(features).persist()
    new = F.col("extracted_at") == zoneless(latest)
    train, test = split.where("not is_test"), split.where(F.col("is_test") & new)
    found = []
    for name, rows in (("champion", train.where(~new)), ("challenger", train)):
        fitted = rows.count()
        if name == "champion" and not fitted:
            continue
        medians = FE.lower_medians(rows, S.NUMERIC_FEATURES)
        model = FO.fit_forest(rows, S.NUMERIC_FEATURES, vocabulary, medians, S.LABEL, spec)
        run_id, run_ts = uuid.uuid4().hex, dt.datetime.now()
        path = T.save_model(store, model, features, vocabulary, medians, run_id, run_ts)
        auc = roc_auc(FO.score(model, test, [S.LABEL]), S.LABEL, "probability").first()[0]
        T.record_metrics(store, run_id, run_ts, path, {"ROC_AUC": auc})
        found.append((name, fitted, test.count(), auc, run_id, run_ts, path))
    split.unpersist()
    best = max(found, key=lambda m: -1.0 if m[3] is None else m[3])  # the first of equals
    serving = spark.createDataFrame([best[4:]], "run_id string, since timestamp_ntz, model_path string")
    store.ensure(SERVING, serving.schema)
    store.append(SERVING, serving)
    return spark.createDataFrame([(*m[:4], m is best) for m in found],
                                 "model string, fitted_rows long, test_rows long, auc double, serving boolean")
