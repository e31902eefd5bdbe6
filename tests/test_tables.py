"""Tables that are replaced many times in one job, or get a few rows at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from spokeline import jobs
from spokeline.session import new_workspace
from spokeline.sources.tables import TableStore


def test_each_value_replaces_the_table_once(spark):
    store = TableStore(spark, new_workspace(spark, "test-tables"))
    store.replace("t", spark.createDataFrame([("old",)], "text string"))
    rows = spark.createDataFrame([("b", 2), ("a", 1), ("c", 2), ("d", 3), ("e", 3)], "text string, day int")
    store.replace_in_turn("t", rows, "day")
    folders = [(number, kind, store.read_commits("t", [(number, kind, path)])) for number, kind, path in store._listing("t")]
    assert [(n, k, sorted(r.text for r in found.collect())) for n, k, found in folders] == [
        (1, "snapshot", ["old"]), (2, "snapshot", ["a"]), (3, "snapshot", ["b", "c"]), (4, "snapshot", ["d", "e"])]
    assert sorted(r.text for r in store.read("t").collect()) == ["d", "e"]
    assert store.read("t").columns == ["text"]
    store.replace("t", spark.createDataFrame([("new",)], "text string"))
    assert [r.text for r in store.read("t").collect()] == ["new"]


def test_a_failed_row_leaves_the_table_as_it_was(spark):
    store = TableStore(spark, new_workspace(spark, "test-tables"))
    store.replace("t", spark.createDataFrame([("old",)], "text string"))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "text string, day int")
    with pytest.raises(Exception, match="no such text"):
        store.replace_in_turn("t", rows.withColumn("text", F.when(F.col("day") == 1, "a").otherwise(
            F.raise_error(F.lit("no such text")))), "day")
    assert [r.text for r in store.read("t").collect()] == ["old"]


def test_staging_takes_one_job_for_all_deliveries(spark, sf01, monkeypatch):
    def one_by_one(*_):
        raise AssertionError("a job for each delivery")

    monkeypatch.setattr(TableStore, "replace", one_by_one)
    assert jobs.stage_replace_job(spark, sf01).count() > 0


def test_few_rows_need_no_python_in_tasks(spark):
    store = TableStore(spark, new_workspace(spark, "few-test"))
    rows = [(dt.datetime(2024, 1, 2, 3, 4, 5), "a"), (dt.datetime(1969, 1, 1), None)]
    frame = store.few(rows, StructType().add("at", TimestampNTZType()).add("text", "string"))
    assert [tuple(r) for r in frame.collect()] == rows
    assert "RDD" not in frame._jdf.queryExecution().executedPlan().toString()
