import pytest

import corpus_pipeline
from morrowatt.llm.scale import stored
from tests.llm.support import generate_text, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our newsletter for more stories."


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[i % 3], text and len(text) or 0)
        for i, (doc_id, text) in enumerate(texts)
    ]
    stored(
        table(spark, "doc_id long, quality int", labels), f"{data_dir}/labels.parquet"
    )
    stored(
        table(spark, "item_id long, text string", benchmark_items),
        f"{data_dir}/benchmark.parquet",
    )
    return stored(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)),
        f"{data_dir}/documents.parquet",
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(i, f"{generate_text(i, 100 + 40 * i)}.") for i in range(40)]
    # Synthetic low-quality text, boilerplate, duplicates and benchmark contamination.
    low_quality = [
        (100 + i, generate_text(i, 60).upper().replace(" ", "!! ")) for i in range(12)
    ]
    with_footer = [
        (200 + i, f"{generate_text(200 + i, 300)}.\n{FOOTER}") for i in range(5)
    ]
    duplicates = [(300, clean[5][1]), (301, f"ka {clean[39][1]}"), clean[6]]
    contaminated = [(400, f"{generate_text(400, 200)} {generate_text(77, 12)}.")]
    edge_cases = [(500, None), (501, ""), (None, f"{generate_text(502, 30_000)}.")]
    labels = [(doc_id, 1) for doc_id, _ in clean[:30]] + [
        (doc_id, 0) for doc_id, _ in low_quality[:9]
    ]
    docs_df = write_tables(
        spark,
        tmp_path,
        clean + low_quality + with_footer + duplicates + contaminated + edge_cases,
        labels,
        [(1, generate_text(77, 40))],
    )

    expected_dtypes = docs_df.dtypes
    expected_ids = {row.doc_id for row in docs_df.collect()}
    outputs = []
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(100, 112), 500, 501}, set(), {300, 301}, {400}]
    ):
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), str(tmp_path / name))
        outputs.append(docs_df.collect())
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in outputs[-1]} == (
            expected_ids := expected_ids - dropped_ids
        )
    assert [row.doc_id for row in outputs[1] if FOOTER in row.text] == [204]
    assert all(
        row.n_chars == len(row.text) and row.score == row.fingerprint == "mine"
        for row in outputs[3]
    )
    assert len(outputs[3]) == len(expected_ids)

    mixed = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)).collect()
    assert {row[:-1] for row in mixed} <= set(outputs[3])
    assert 1 < max(row.copy for row in mixed) <= 3


@pytest.mark.parametrize(
    "texts, size", [([], 0), ([(1, "only one"), (1, "only one")], 1)]
)
def test_pipeline_runs_without_labels_or_benchmark(spark, tmp_path, texts, size):
    write_tables(spark, tmp_path, texts, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == size
