import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from morrowatt.llm import bwt, minimizers, repeat_screen
from morrowatt.llm.corpus import identity_columns, text_bytes
from morrowatt.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    doc_id_sort_key,
    collect_checked_results,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xfe", b"abababab"]), max_size=8
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
@example(
    [
        [b"ab" * 20],
        [(b"ab" * 20)[:length] + end for length in range(41) for end in (b"", b"\xfe")],
        [b"ab" * 20],
    ]
)
def test_merged_bwt_shards_match_naive_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
    suffixes = sorted(
        (text[offset:], i, offset)
        for i, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    merged = bwt.merge_bwts([bwt.build_bwt(shard) for shard in shards])
    assert merged.symbols.tolist() == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([left[0], right[0]]))
        for left, right in itertools.pairwise(suffixes)
    ]
    assert merged.common_prefixes.tolist() == [0, *lcp_lengths]
    suffix_array = bwt.recover_suffix_array(merged.symbols, np.diff(starts) - 1)
    assert suffix_array.tolist() == [starts[i] + offset for _, i, offset in suffixes]


@pytest.mark.parametrize("window, gram", [(1, 1), (9, 3), (20, 12), (20, 20)])
def test_identical_windows_get_same_label_across_tiles(monkeypatch, window, gram):
    monkeypatch.setattr(minimizers, "TILE", 17)
    passage = generate_text(1, 40).encode()
    texts = [passage, b"", b"xy", b"lead" + passage, passage[30:] + b"a" * 90]
    labels, covered = {}, []
    for text_index, start, stop, label in zip(
        *minimizers.minimizer_runs(texts, window, gram).at_most(16)
    ):
        for offset in range(start, stop):
            assert (
                labels.setdefault(texts[text_index][offset : offset + window], label)
                == label
            )
            covered.append((text_index, offset))
    assert covered == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_packing_minimizer_runs_is_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(repeat_screen, "SLAB_BYTES", 1000)

    def collect_packed_runs(rows):
        texts_df = (
            make_documents_df(spark, rows)
            .coalesce(1)
            .select(*identity_columns(), text_bytes().alias("data"))
        )
        return sorted(repeat_screen.pack_minimizer_runs(texts_df, 50, 4).collect())

    rows = [(i, f"{generate_text(i, 20)} {generate_text(99, 20)}") for i in range(10)]
    assert collect_packed_runs(rows) == collect_packed_runs(rows[::-1])


def assert_matches_brute_force(spark, rows, window, **options):
    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: -doc_id_sort_key(row[0])):
        data = (text or "").encode()
        min_doc_ids.update(
            (data[offset : offset + window], doc_id_sort_key(doc_id))
            for offset in range(len(data) - window + 1)
        )
    results = collect_checked_results(
        remove_repeats(make_documents_df(spark, rows), window, **options), rows
    )
    for row in results:
        data = (row.text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if min_doc_ids[data[offset : offset + window]] < doc_id_sort_key(
                row.doc_id
            ):
                removed_mask[offset : offset + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        assert [boundary for span in row.removed for boundary in span] == boundaries
        assert row.kept == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
    return {
        row.doc_id: sum(stop - start for start, stop in row.removed) for row in results
    }


def test_removed_bytes_match_brute_force(spark):
    passage = generate_text(1, 120)
    digits = "".join(map(str, range(100, 160)))
    rows = [
        (5, f"{generate_text(2, 30)} {passage} {digits}"),
        (3, f"{passage[200:500]}|{generate_text(3, 30)}"),
        (7, f"|{digits[:49]}|"),
        (8, f"|{digits[60:110]}{digits[:50]}|"),
        (9, generate_text(4, 30) * 3),
        (10, "a" * 60),
        *((20 + i, f"{generate_text(i, 3)} {passage[i:]}") for i in range(30)),
        *make_edge_case_documents(),
    ]
    removed = assert_matches_brute_force(spark, rows, 50)
    assert [removed[doc_id] for doc_id in (3, 7, 8, 9, 10)] == [0, 0, 100, 0, 60]


def test_removes_exact_duplicates_and_still_compares_first_copy_with_other_texts(spark):
    text = generate_text(1, 60)
    window_sized_text = "x" * 49 + "y"
    short_text = "z" * 49
    rows = [
        (1, text[100:200]),
        (2, text),
        (2, text),
        (4, text[200:300]),
        (5, generate_text(2, 30) + text[:70]),
    ]
    rows += [(i, text) for i in range(5, 400)] + [
        (500, window_sized_text),
        (501, window_sized_text),
        (502, short_text),
        (503, short_text),
    ]
    removed = assert_matches_brute_force(spark, rows, 50)
    sizes = [len(part.encode()) for part in (text[100:200], text[200:300], text)]
    assert [removed[doc_id] for doc_id in (1, 2, 4, 399, 500, 501, 503)] == [
        0,
        *sizes,
        0,
        50,
        0,
    ]


def test_splitting_oversized_minimizer_buckets_preserves_results(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("aé", k=80))) for i in range(60)]
    removed = assert_matches_brute_force(spark, rows, 18, bucket_bytes=16, shards=2)
    assert len(set(removed.values())) > 10


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "short")],
        [(1, generate_text(1, 50)), (2, generate_text(2, 50))],
    ],
)
def test_removes_nothing_without_duplicates(spark, rows):
    assert not any(assert_matches_brute_force(spark, rows, 50).values())
