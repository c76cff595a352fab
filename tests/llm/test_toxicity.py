"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import random

import pytest

from morrowatt.llm.lexicon import LexiconMatcher, normalize_words
from morrowatt.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_checked_results,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TERM_WEIGHTS = {
    "idiot": 1.0,
    "loser": 0.8,
    "trash": 0.5,
    "grub*": 0.2,
    "grubby": 0.3,
    "get lost": 0.4,
}


@pytest.mark.parametrize(
    "text, weights",
    [
        ("You IDIOT! Idiot, idiot$$$", [1.0, 1.0, 1.0]),
        ("1d10t id!ot l053r 1oser tr@$h", [1.0, 1.0, 0.8, 0.8, 0.5]),
        ("іdіоt ＩＤＩＯＴ id\u200biot “idiot”", [1.0] * 4),
        ("idiotic closer ioser ldlot 10532", []),
        ("a trash can, a TRASH-c4n, but trash cannot", [0.5]),
        ("grub grubs grubby shrub", [0.3, 0.2, 0.2]),
        ("get\n lost", [0.4]),
        ("", []),
    ],
)
def test_lexicon_matcher_returns_weights_of_matched_terms(text, weights):
    assert (
        sorted(
            LexiconMatcher(TERM_WEIGHTS, ["trash can"]).weights(normalize_words(text)),
            reverse=True,
        )
        == weights
    )


def test_learned_lexicon_detects_unseen_spellings_and_accounts_for_length(spark):
    rng = random.Random(1)

    def make_text(doc_id):
        insults = [
            rng.choice(["idiot", "trash", f"grub{generate_text(doc_id + n, 1)}"])
            for n in range(3)
        ]
        return " ".join(
            [generate_text(doc_id, 80), *(insults if doc_id % 5 == 0 else [])]
        )

    unseen_texts = {
        300: f"{generate_text(300, 60)} 1d10t тrаsh",
        301: f"{generate_text(301, 60)} grubxyz grubqq",
        302: f"{generate_text(302, 60)} nitwit nitwit",
        303: f"{generate_text(303, 60)} trash can trash bag",
        304: f"{generate_text(300, 6000)} 1d10t тrаsh",
    }
    rows = (
        [(doc_id, make_text(doc_id)) for doc_id in range(260)]
        + list(unseen_texts.items())
        + make_edge_case_documents()
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 5 == 0)) for n in range(200)]
        + [(None, 1), (201, None), (1000, 0)],
    )
    model = fit_toxicity(
        make_documents_df(spark, rows), labels_df, known_terms={"nitwit": 1.0}
    )
    results = collect_checked_results(
        score_toxicity(make_documents_df(spark, rows), model), rows
    )
    assert all(0 <= row.score <= 1 for row in results)
    assert {row.doc_id for row in results if row.score >= 0.5} - {304} == {
        *range(0, 260, 5),
        300,
        301,
        302,
    }
    scores = {row.doc_id: row.score for row in results}
    assert scores[1000] == scores[1001] == scores[303] < scores[304] < scores[300]


def test_handles_empty_labels_single_class_and_empty_documents(spark):
    docs_df = make_documents_df(spark, [(1, "text")])
    assert (
        score_toxicity(
            docs_df,
            fit_toxicity(make_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])),
        )
        .first()
        .score
        == 0.5
    )
    model = fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, [(1, 0)]))
    assert score_toxicity(docs_df, model).first().score < 0.5
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
