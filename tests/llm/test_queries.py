import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from morrowatt.llm import queries, queries_sql
from morrowatt.llm.corpus import read_table
from tests.support import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["lines", "archives", "benchmark"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_duckdb_query(statement, sample_dir))


def test_nearest_neighbor_search_has_full_recall(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    ids = embeddings["vec_id"].to_numpy()
    bits = np.array(embeddings["embedding"].to_pylist()) > 0
    expected = {
        (query_id, neighbor_id)
        for query_id, query_bits in zip(ids, bits)
        if query_id % 20 == 0
        for neighbor_id in ids[
            np.argsort((bits != query_bits).sum(axis=1), kind="stable")[:10]
        ]
    }
    results = queries.nearest_embeddings(spark, sample_dir).collect()
    assert {(row.query_id, row.neighbor_id) for row in results} == expected


@pytest.mark.parametrize(
    "query, label, verdict",
    [
        (queries.quality_scores, "quality", "keep"),
        (queries.toxicity_scores, "toxic", "predicted"),
    ],
)
def test_classifier_has_high_holdout_recall_for_both_classes(
    spark, query, label, verdict
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for class_value in (0, 1):
        assert (
            np.mean(
                [
                    row[verdict] == class_value
                    for row in rows
                    if row[label] == class_value
                ]
            )
            > 0.9
        )
