import math

import pytest
from pyspark.sql.functions import col, lit

from morrowatt.llm.quality import (
    classify_quality,
    drop_low_quality,
    shrink_by_site,
    url_host,
    url_section,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_checked_results,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"
SCORED_URLS_SCHEMA = "name string, host string, path string, evidence double"


def generate_synthetic_text(doc_id):
    """Generate a document's text, making every fourth document deliberately low quality."""
    text = generate_text(doc_id, 30 + doc_id)
    return f"{text}." if doc_id % 4 else text.upper().replace(" ", "!! ")


def test_rejects_unseen_low_quality_documents_and_scores_edge_cases(spark):
    rows = [
        (doc_id, generate_synthetic_text(doc_id)) for doc_id in range(120)
    ] + make_edge_case_documents()
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(80)]
        + [(None, 1), (90, None), (1, 1), (5000, 0)],
    )
    results = collect_checked_results(
        classify_quality(
            make_documents_df(spark, rows), labels_df, col("doc_id") % 3, lit(None)
        ),
        rows,
    )
    assert all(
        row.keep == (row.doc_id % 4 > 0)
        for row in results
        if row.doc_id in range(80, 120)
    )
    assert all(
        0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in results
    )
    assert {row.score for row in results if row.doc_id in (1000, 1001, 1002)} == {0}
    filtered_df = drop_low_quality(
        make_documents_df(spark, rows), labels_df, col("doc_id") % 3, lit(None)
    )
    collect_checked_results(
        filtered_df, [(row.doc_id, row.text) for row in results if row.keep]
    )


def test_site_prior_shifts_borderline_scores_according_to_sample_size(spark):
    sites = [
        ("good", "news", 95, 5),
        ("good", "forum", 5, 25),
        ("spam", "a", 5, 95),
        ("tiny", "a", 0, 1),
    ]
    rows = [
        ("", host, path, 9.0 if n < n_good else -9.0)
        for host, path, n_good, n_bad in sites
        for n in range(n_good + n_bad)
    ]
    borderline_urls = [site[:2] for site in sites] + [
        ("good", "new"),
        ("spam", "new"),
        ("unknown", "a"),
    ]
    rows += [(f"{host}/{path}", host, path, 0.0) for host, path in borderline_urls] + [
        ("sure", "spam", "a", 9.0)
    ]
    scores = {
        row.name: row.score
        for row in shrink_by_site(table(spark, SCORED_URLS_SCHEMA, rows)).collect()
    }
    assert scores["unknown/a"] == pytest.approx(0.5)
    assert (
        scores["spam/a"]
        < scores["spam/new"]
        < scores["tiny/a"]
        < 0.5
        < scores["good/new"]
        < scores["good/news"]
    )
    assert scores["good/forum"] < 0.5 and scores["sure"] > 0.99


def test_site_differences_within_sampling_noise_do_not_affect_scores(spark):
    rows = [
        ("", str(host), "a", 2.0 if n < 10 + host % 2 else -2.0)
        for host in range(10)
        for n in range(20)
    ]
    for row in shrink_by_site(table(spark, SCORED_URLS_SCHEMA, rows)).collect():
        assert row.score == pytest.approx(1 / (1 + math.exp(-row.evidence)), abs=1e-4)


def test_handles_empty_labels_and_empty_documents(spark):
    null_site_cols = lit(None), lit(None)
    [row] = classify_quality(
        make_documents_df(spark, [(1, "some text")]),
        table(spark, LABELS_SCHEMA, []),
        *null_site_cols,
    ).collect()
    assert (row.score, row.keep) == (0.5, True)
    assert (
        classify_quality(
            make_documents_df(spark, []),
            table(spark, LABELS_SCHEMA, [(1, 1)]),
            *null_site_cols,
        ).collect()
        == []
    )


def test_extracts_host_and_section_from_url(spark):
    urls_df = table(
        spark,
        "url string",
        [("https://WWW.Example.com/en/a/b?x=1",), ("http://a.example/x",), ("::",)],
    )
    results = urls_df.select(url_host(col("url")), url_section(col("url"))).collect()
    assert list(map(tuple, results)) == [
        ("example.com", "en"),
        ("a.example", ""),
        (None, None),
    ]
