"""Laws of the saved order-channel model."""

import pytest
from pyspark.sql import functions as F

from spokeline import jobs
from spokeline.plans import training as T
from spokeline.session import new_workspace
from spokeline.sources.tables import TableStore


def test_reloaded_model_scores_identically_and_encodes_unseen_values(spark, sf001):
    store = TableStore(spark, new_workspace(spark, "test-model"))
    features = jobs._features(spark, sf001, store)
    run = T.train_and_evaluate(store, features)
    assert set(run["metrics"]) == set(T.METRIC_NAMES)
    assert all(0.0 <= v <= 1.0 for v in run["metrics"].values())
    first = sorted(tuple(r) for r in T.batch_score(store, features)
                   .select("transaction_id", "online_order").collect())
    second = sorted(tuple(r) for r in T.batch_score(store, features)
                    .select("transaction_id", "online_order").collect())
    assert first == second and len(first) == features.count()
    stored_runs = store.read("run_metrics")
    assert stored_runs.count() == 4
    assert stored_runs.select("experiment", "model_name").distinct().collect()[0] == \
        ("MyExp", "RandomForestModel")
    # a made-up segment value that the saved vocabulary has never seen
    unseen = features.limit(3).withColumn("wealth_segment", F.lit("Unseen Segment"))
    info, model = T.load_newest_model(store)
    table = T.predictions_table(model, unseen, info["vocabulary"]).collect()
    assert all(set(r["wealth_segment"].values()) == {0} for r in table)
    assert all(r["online_order"] in (0, 1) for r in table)
    # rows that don't fit the saved input schema fail by column name
    assert T.checked_input(features.withColumn("more", F.lit(1)), info).columns[-1] == "more"
    wrong = features.drop("owns_car").withColumn("age", F.col("age").cast("string"))
    with pytest.raises(ValueError, match="age is string, not int; owns_car is missing"):
        T.batch_score(store, wrong)
    assert T.batch_score(store, features).count() == len(first)
