import re

import pytest

from morrowatt.llm import scale
from morrowatt.llm.decontamination import drop_contaminated, find_contamination
from morrowatt.llm.positional_index import PositionalIndex
from tests.llm.support import (
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    collect_checked_results,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_hits_brute_force(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item, ngram_size = tokenize_words(item), min(len(tokenize_words(item)), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [scale.MAX_BROADCAST_BYTES, 0])
def test_hits_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scale, "MAX_BROADCAST_BYTES", broadcast_bytes)
    passage = generate_text(1, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[15:])),
        (3, "Short, ITEM"),
        (3, "la la"),
        (4, "Één word"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, "never said anywhere"),
        (None, "nameless"),
        (8, generate_text(901, 60)),
        (3, "la la"),
    ]
    rows = [
        (
            1,
            f"{generate_text(2, 9)} {'; '.join(passage[2:14])} {generate_text(3, 70)} {'_'.join(passage[18:])}",
        ),
        (2, " ".join(passage[:9] + ["break"] + passage[9:18])),
        (3, "a SHORT item la la la, item short"),
        (4, "één word nameless"),
        *make_edge_case_documents(),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        with_conflicting_columns(table(spark, ITEMS_SCHEMA, items)),
    )
    for row in collect_checked_results(result_df, rows):
        n_words, hit_positions, item_ids = find_hits_brute_force(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert {
            position for span in row.hit_spans for position in range(*span)
        } == hit_positions
    assert [len(find_hits_brute_force(text, items)[1]) for _, text in rows[:4]] == [
        24,
        0,
        5,
        1,
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_proximity_search_matches_brute_force(spark, tmp_path, slop):
    rows = [(i, generate_text(i, 120, vocabulary=6)) for i in range(4)]
    phrases = [
        (i, generate_text(50 + i, 1 + i % 5, vocabulary=6).split()) for i in range(12)
    ]
    expected = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        for (phrase_id, terms), start in (
            (phrase, start) for phrase in phrases for start in range(len(words))
        ):
            window_iter = iter(
                enumerate(words[start : start + len(terms) + slop], start + 1)
            )
            end_positions = [
                next((end for end, word in window_iter if word == term), None)
                for term in terms
            ]
            if words[start] == terms[0] and None not in end_positions:
                expected.append(
                    (
                        doc_id,
                        phrase_id,
                        start,
                        end_positions[-1],
                        end_positions[-1] - start - len(terms),
                    )
                )
    PositionalIndex.build(make_documents_df(spark, rows), str(tmp_path / "index"))
    phrases_df = table(
        spark, "phrase_id long, terms array<string>", [*phrases, (98, []), (99, None)]
    )
    result_df = (
        PositionalIndex.load(spark, str(tmp_path / "index"))
        .matches(phrases_df, slop)
        .drop("text_key")
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert {match[-1] for match in expected} == set(range(slop + 1))


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, "the answer is five"),
        (1, "clean"),
        (None, "The answer, is"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), table(spark, ITEMS_SCHEMA, [(1, "answer is")])
    )
    collect_checked_results(clean_df, [(1, "clean"), (None, None)])


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    [row] = find_contamination(
        make_documents_df(spark, [(1, "a b")]), table(spark, ITEMS_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
