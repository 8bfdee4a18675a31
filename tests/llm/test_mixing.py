from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_rows,
    count_rows_by,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    executed_plan,
    collect_by_key,
    collect_records,
    session_settings,
)
from tillwatch.llm import queries, recipe
from tillwatch.llm.mixing import SamplingSpec, apply_mix, cyclic_weights, plan_mix


def reference_targets(source_sizes: Counter) -> dict:
    """Allocate the budget by weight, cap each source at 3x its size and redistribute the excess."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        scale = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if scale * weights[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_matches_targets(plan_rows: list[dict], input_rows) -> None:
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in input_rows
    ]
    assert count_rows_by(plan_rows, "doc_id", "source", "size") == Counter(doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        epochs = int(target // source_sizes[source]) if source_sizes[source] else 0
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert epochs <= row["copies"] <= min(epochs + 1, 3)
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows) / 2


def test_query_meets_targets_regardless_of_partitioning(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_rows(sample_dir, "documents")
    ]
    result_df = queries.source_mix(spark, sample_dir)
    actual = collect_by_key(result_df, "doc_id")
    assert_matches_targets(list(actual.values()), rows)
    assert all(row["taken"] == row["size"] * row["copies"] for row in actual.values())
    support.assert_native_plan(executed_plan(result_df))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_by_key(queries.source_mix(spark, sample_dir), "doc_id") == actual


def test_plans_and_resamples_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "", "blank"),
        *[(21, "w " * 900, "😀")] * 40,
        (22, "w", "\uffff"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copies")
    plan_df = recipe.build_mix_plan(docs)
    assert_matches_targets(plan_rows := collect_records(plan_df), rows)
    mixed_df = apply_mix(docs, plan_df, recipe.mix_sampling_spec())
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(
        (row["doc_id"], row["source"]) for row in collect_records(mixed_df)
    ) == Counter(
        (row["doc_id"], row["source"])
        for row in plan_rows
        for _ in range(row["copies"])
    )


@pytest.mark.usefixtures("small_tables_are_broadcast")
def test_apply_mix_uses_single_scan_without_shuffle(spark, sample_dir):
    docs = recipe.read_table(spark, sample_dir, "documents")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = apply_mix(
            docs, plan_df := recipe.build_mix_plan(docs), recipe.mix_sampling_spec()
        )
        physical_plan = executed_plan(mixed_df)
    assert (
        "ShuffleQueryStage" not in physical_plan
        and physical_plan.count("FileScan parquet [doc_id") == 1
    )
    support.assert_native_plan(physical_plan)
    expected_counts = Counter(dict(plan_df.select("doc_id", "copies").collect()))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


@pytest.mark.parametrize("budget_share", [0.0, 0.4, 1.7, 5.0])
def test_mix_matches_plan_across_budgets_with_duplicate_and_zero_weight_rows(
    spark, budget_share
):
    docs = spark.range(600).selectExpr(
        "id % 60 AS doc_id", "nullif(id % 4, 0) AS source"
    )
    spec = SamplingSpec(size=F.col("doc_id") % 7 - 1, quality=F.col("doc_id") % 3)
    plan_df = plan_mix(
        docs, cyclic_weights(docs, [5, 2, 1]), spec, budget_share=budget_share
    )
    expected_counts = Counter(dict(plan_df.groupBy("doc_id").sum("copies").collect()))
    assert (
        Counter(row.doc_id for row in apply_mix(docs, plan_df, spec).collect())
        == expected_counts
    )


def test_samples_documents_in_proportion_to_quality(spark):
    source = F.when(F.col("id") < 30_000, "web").otherwise("unlisted")
    docs = spark.range(30_100).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    weights_df = spark.sql("SELECT 'web' AS source, 1.0 AS weight")
    quality = F.array(F.lit(3.0), F.lit(1.0), F.lit(None))[F.col("doc_id") % 3]
    plan_df = plan_mix(
        docs,
        weights_df,
        SamplingSpec(size=F.lit(1), quality=quality),
        budget_share=0.05,
    )
    sampled_rows = plan_df.filter("copies > 0").collect()
    group_counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 1_505 and {row.source for row in sampled_rows} == {
        "web"
    }
    assert (
        group_counts[0] / group_counts[1] == pytest.approx(3, rel=0.2)
        and group_counts[2] == 0
    )
