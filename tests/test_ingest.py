"""Tests for CSV ingestion using synthetic files, some of them deliberately malformed."""

import csv
import re

import pytest
from tillwatch.columns import TIME
from tillwatch.errors import MissingInputError
from tillwatch.sources.queries import sql_over_loaded_tables

HEADER = f"txn_id,{TIME},category,amt,dob,is_fraud"


def make_payment_line(txn_id: int) -> str:
    return f"{txn_id},2024-01-01 10:00:00,fuel,1.5,1990-01-01,0"


def txn_ids(warehouse, table: str = "fraud_train") -> list[int]:
    return [
        int(row.txn_id) for row in warehouse.read(table).orderBy("row_id").collect()
    ]


def test_sql_runs_arbitrary_statements_and_propagates_errors(
    spark, awkward, awkward_dir, tmp_path
):
    count_df = sql_over_loaded_tables(
        spark, awkward_dir, "SELECT count(*), '{a}' FROM fraud_test"
    )
    assert tuple(count_df.first()) == (len(awkward["fraud_test"]), "{a}")
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        sql_over_loaded_tables(spark, awkward_dir, "SELECT nothing FROM fraud_train")
    with pytest.raises(MissingInputError, match="fraud_train"):
        sql_over_loaded_tables(spark, str(tmp_path))
