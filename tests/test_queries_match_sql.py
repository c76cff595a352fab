"""Compare each query that has an exact result with its DuckDB reference SQL, on sample and edge-case tables."""

import pytest

from morrowatt.queries import (
    features,
    monitoring,
    quality,
    quality_sql,
)
from morrowatt.session import run_concurrently
from tests.support import assert_same_rows, run_duckdb_query


def test_training_quality_gate_matches_sql_and_reports_each_failure(spark, data_dir):
    results = quality.quality_gate_training(spark, data_dir).toArrow()
    assert_same_rows(
        results.drop_columns("report"),
        run_duckdb_query(quality_sql.TRAINING_VERDICTS, data_dir),
    )
    for row in results.to_pylist():
        assert (
            len([issue for issue in row["report"].split("; ") if issue])
            == row["issues"]
        )
