import itertools
import random

import pytest
import xxhash

from morrowatt.llm import simhash
from morrowatt.llm.corpus import MAX_DOC_ID
from morrowatt.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    doc_id_sort_key,
    collect_checked_results,
    table,
    tokenize,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_simhash(text):
    words = tokenize(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_groups_brute_force(fingerprints, max_distance):
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in itertools.combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def make_corpus():
    long_text = generate_text(1, 1500)
    near_duplicates = [
        (10 + i, f"{long_text} {generate_text(i, i % 7)}") for i in range(30)
    ]
    return [
        (1, "one Two"),
        (2, "ONE\ttwo\n"),
        (3, generate_text(3, 200)),
        (4, long_text.upper()),
        *near_duplicates,
        *make_edge_case_documents(),
    ]


def test_fingerprints_and_components_match_brute_force(spark):
    rows = make_corpus()
    fingerprints = {text: compute_reference_simhash(text) for _, text in rows}
    groups = find_groups_brute_force(fingerprints.values(), 4)
    assert max(map(len, groups.values())) > 3
    for row in collect_checked_results(
        find_near_duplicates(make_documents_df(spark, rows)), rows
    ):
        min_doc_id = min(
            doc_id_sort_key(doc_id)
            for doc_id, text in rows
            if fingerprints[text] in groups[fingerprints[row.text]]
        )
        assert (row.fingerprint, row.component_id) == (
            fingerprints[row.text],
            None if min_doc_id == MAX_DOC_ID else min_doc_id,
        )


@pytest.mark.parametrize("distance, block_size", [(4, 256), (4, 2), (1, 2), (7, 5)])
def test_links_fingerprints_regardless_of_which_bits_differ(
    spark, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(to_signed_int64(bits))
            bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([distance, distance, distance + 1])
                )
            )
    fingerprints |= {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(64), 3)))
        for _ in range(150)
    }
    links_df = link_fingerprints(
        table(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        distance,
        block_size,
    )
    groups = find_groups_brute_force(fingerprints, distance)
    assert dict(links_df.collect()) == {
        fp: min(group) for fp, group in groups.items() if fp != min(group)
    }


def test_finds_isolated_pairs_in_skewed_segment_buckets(spark):
    rng, fingerprints = random.Random(1), []
    for i in range(300):
        bits = rng.getrandbits(43) << 21 | i % 2
        flipped_bits = rng.sample(range(21, 42), 2) + rng.sample(range(42, 64), 2)
        fingerprints += [
            to_signed_int64(bits),
            to_signed_int64(bits ^ sum(1 << bit for bit in flipped_bits)),
        ]
    links_df = link_fingerprints(
        table(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        4,
        block_size=3,
    )
    assert dict(links_df.collect()) == {
        max(pair): min(pair) for pair in zip(fingerprints[::2], fingerprints[1::2])
    }


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(5, 80)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (None, text),
        (3, generate_text(6, 80)),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    collect_checked_results(
        deduplicated_df,
        [(3, text), (3, generate_text(6, 80)), (8, None), (None, "alone")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signature_variants_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        simhash, "connected_components", lambda links_df: links_df.explain() or links_df
    )
    link_fingerprints(
        spark.range(200).toDF("fingerprint"), max_distance=4, block_size=8
    )
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
