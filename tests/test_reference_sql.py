"""Each job with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from spokeline import jobs
from spokeline.crosscheck import compare, reference_sql


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf01, name):
    ok, message = compare(getattr(jobs, f"{name}_job")(spark, sf01), sf01, reference_sql()[name])
    assert ok, message


@pytest.mark.parametrize("name", ["load_transactions", "load_customers", "load_products",
                                  "feature_table", "transaction_id_conflicts", "stage_cast_audit",
                                  "encoded_features", "assemble_features", "one_hot",
                                  "quarantine_bad_rows", "key_violations", "upsert_change_log",
                                  "also_bought", "order_history_features"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    ok, message = compare(getattr(jobs, f"{name}_job")(spark, odd), odd, reference_sql()[name])
    assert ok, message
