"""Repeated transaction ids."""

import datetime as dt

from spokeline import schemas as S
from spokeline.plans.reports import transaction_id_conflicts


def test_only_lines_of_repeated_ids_are_moved(spark):
    rows = [{c: "1" for c in S.TRANSACTION_SHEET_COLUMNS} | {"transaction_id": i, "brand": brand, "src_file": "f", "src_row": row,
            "extracted_at": dt.datetime(2024, 1, 1)} for i, brand, row in
            [("1", "a", 2), ("1", "a", 3), (" 2", "a", 4), ("2", "b", 5), ("3", "a", 6), ("3", "a", 6), ("4", "a", 7)]]
    schema = ", ".join(f"{c} string" for c in S.TRANSACTION_SHEET_COLUMNS) + ", src_file string, src_row long, extracted_at timestamp_ntz"
    names = [*S.TRANSACTION_SHEET_COLUMNS, "src_file", "src_row", "extracted_at"]
    found = transaction_id_conflicts(spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema))
    assert sorted(map(tuple, found.collect())) == [(1, 2, "f", 2, True), (2, 2, "f", 4, False)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
