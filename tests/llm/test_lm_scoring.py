import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from morrowatt.llm import lm_scoring
from morrowatt.llm.lm_scoring import score_documents
from tests.llm.support import (
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    collect_checked_results,
    tokenize,
)


def iter_bit_events(text, depth):
    """Yield (preceding bits in the byte, reversed context bytes, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def compute_ctw_log_probability(events, level, depth):
    """Return the reference CTW log probability: an equal mix of the node's KT estimate and its children's product."""
    bit_counts = [0, 0]
    node_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in events:
        node_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return node_log_prob
    split_log_prob = sum(
        compute_ctw_log_probability(child, level + 1, depth)
        for child in children.values()
    )
    return max(node_log_prob, split_log_prob) + math.log(
        (1 + math.exp(-abs(node_log_prob - split_log_prob))) / 2
    )


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_ctw_probability_ratios(spark, monkeypatch, depth):
    monkeypatch.setattr(lm_scoring, "CHUNKS_PER_LANE", 2)
    rows = [
        (1, "abracadabra ABRA"),
        (2, "cadabra é abra"),
        (2, "cadabra é abra"),
        (3, ""),
        (8, "abra zé"),
        (9, None),
    ]
    events_by_prefix = defaultdict(list)
    for prefix, context, bit in (
        event
        for doc_id, text in rows
        if doc_id < 5
        for event in iter_bit_events(text, depth)
    ):
        events_by_prefix[prefix].append((context, bit))
    for row in collect_checked_results(
        score_documents(make_documents_df(spark, rows), col("doc_id") < 5, depth), rows
    ):
        log_prob = sum(
            compute_ctw_log_probability(
                [*events_by_prefix[prefix], (context, bit)], 0, depth
            )
            - compute_ctw_log_probability(events_by_prefix[prefix], 0, depth)
            for prefix, context, bit in iter_bit_events(row.text, depth)
        )
        assert row.score == pytest.approx(log_prob / math.log(10), rel=1e-8)
        assert row.bits_per_byte == pytest.approx(
            -log_prob / math.log(2) / (len((row.text or "").encode()) + 1)
        )


def test_unigram_baseline_is_exact_and_held_out_text_outscores_reversed_text(spark):
    rows = [
        (-1, generate_text(7, 200)),
        (-2, generate_text(7, 200)[::-1]),
        *make_edge_case_documents(),
    ]
    rows.append((1, " \tonly\x1cASCII\x85white\xa0space\x0bSEPARATES  "))
    train_counts = Counter(
        token
        for doc_id, text in rows
        if (doc_id or 0) > 0
        for token in [*tokenize(text), None]
    )
    denominator = train_counts.total() + 0.5 * (len(train_counts) + 1)
    scored_rows = collect_checked_results(
        score_documents(make_documents_df(spark, rows), col("doc_id") > 0), rows
    )
    for row in scored_rows:
        token_counts = [train_counts[token] for token in [*tokenize(row.text), None]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / denominator) for count in token_counts)
        )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert bits_per_byte[-1] < 2 and bits_per_byte[-2] > 4


def test_scores_are_independent_of_chunk_size(spark):
    docs_df = make_documents_df(spark, [(i, generate_text(i, 4)) for i in range(400)])
    large_chunk_scores, small_chunk_scores = (
        score_documents(docs_df, col("doc_id") > 99, depth=1, chunk_bytes=size)
        .toArrow()
        .sort_by("doc_id")
        for size in (1 << 20, 550)
    )
    for column in ("score", "base_score", "n_known"):
        assert small_chunk_scores[column].to_pylist() == pytest.approx(
            large_chunk_scores[column].to_pylist()
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = score_documents(
        make_documents_df(spark, [(1, "some text")]), lit(False), depth=1
    ).collect()
    assert (row.bits_per_byte, row.train_tokens, row.n_known) == (
        pytest.approx(8),
        0,
        0,
    )
    assert (
        score_documents(make_documents_df(spark, []), lit(True), depth=1).collect()
        == []
    )
