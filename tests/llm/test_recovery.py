"""Tests that query results are independent of partitioning and task retries."""

import pytest
from pyspark.sql.functions import desc

from ledgersift.llm import queries
from ledgersift.plans.inputs import read_table
from tests.llm.made_up import collect_by_doc_id
from tests.support import fail_first_task_attempts


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.bpe_round_trip,
        queries.language_predictions,
        queries.secret_findings,
        queries.token_budgets,
        queries.toxicity_scores,
    ],
)
def test_results_are_stable_under_repartitioning_and_retries(
    spark, tiny_data, monkeypatch, query
):
    def read_shuffled_with_failures(session, data_dir):
        docs = read_table(session, data_dir, "documents")
        return fail_first_task_attempts(
            docs.repartition(3, "text").sortWithinPartitions(desc("doc_id"))
        )

    baseline = collect_by_doc_id(query(spark, tiny_data))
    monkeypatch.setattr(queries, "read_documents", read_shuffled_with_failures)
    assert baseline and collect_by_doc_id(query(spark, tiny_data)) == [
        pytest.approx(row) for row in baseline
    ]
