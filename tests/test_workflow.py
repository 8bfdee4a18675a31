"""End-to-end tests from input files to the holdout report, via the library API and the CLI."""

from dataclasses import replace

import pytest
from tillwatch.cli import main
from tillwatch.errors import MissingInputError
from tillwatch.plans.workflow import STAGES, Workflow
from tillwatch.sources.tables import read_table
from tillwatch.sql_text import load_sql

EXPECTED_COUNTS = f"""
    SELECT count(*) FILTER (side = 'train') AS train_rows,
           count(*) FILTER (side = 'test') AS test_rows,
           count(reason) AS rejected_lines,
           count(*) FILTER (side = 'train' AND is_fraud = 1) AS train_frauds,
           train_rows AS feature_rows,
           (count(is_fraud) FILTER (side = 'train') + 4) // 5 AS n_validation,
           count(is_fraud) FILTER (side = 'test') AS holdout_rows,
           count(*) FILTER (side = 'test' AND is_fraud = 1) AS holdout_frauds
    FROM (SELECT *, if(reason IS NULL, dataset, NULL) AS side FROM ({load_sql("judged_lines")}))
"""


@pytest.mark.parametrize("stage", STAGES)
def test_stage_raises_on_missing_input(warehouse, stage):
    with pytest.raises(MissingInputError):
        Workflow(warehouse).run_stage(stage)
    assert warehouse.snapshot().version == 0


def test_cli_lists_and_runs_queries(warehouse, awkward_dir, capsys):
    assert main(["list"]) == 0
    assert "fraud_hotspots: Cities ranked" in capsys.readouterr().out
    options = ["--data", awkward_dir, "--warehouse", warehouse.root.path]
    assert main(["query", "fraud_profile", *options]) == 0
    assert warehouse.snapshot().has("fraud_profile")
    assert main(["query", "class_share", *options]) == 1
