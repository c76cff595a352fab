from collections import defaultdict

import numpy as np

from morrowatt.llm.cuckoo import CuckooFilter
from morrowatt.llm.line_dedup import LineIndex, LineDedupRule, drop_repeated_lines
from tests.llm.support import (
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    doc_id_sort_key,
    collect_checked_results,
    table,
)

FOOTER = "Subscribe to our newsletter for more stories"


def find_dropped_lines_brute_force(indexed_docs, rule=LineDedupRule()):
    def get_line_keys(text):
        return [line.strip(" \t\n\x0b\x0c\r") for line in lower(text).split("\n")]

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_docs:
        for key in get_line_keys(text):
            doc_ids_by_line[key].add(doc_id_sort_key(doc_id))

    def get_dropped_lines(doc_id, text):
        is_repeated = [
            len(key) >= rule.min_chars
            and len(doc_ids_by_line[key]) >= rule.min_documents
            for key in get_line_keys(text)
        ]
        return [
            n
            for n, key in enumerate(get_line_keys(text))
            if is_repeated[n] and doc_id_sort_key(doc_id) != max(doc_ids_by_line[key])
        ]

    return get_dropped_lines


def assert_deduplicated(result_df, rows, get_dropped_lines):
    for row in result_df.collect():
        original_text = rows[row.number][1]
        lines, dropped_lines = (original_text or "").split("\n"), get_dropped_lines(
            *rows[row.number]
        )
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in set(dropped_lines)
        )
        assert (row.n_lines, row.dropped_lines, row.text) == (
            len(lines),
            dropped_lines,
            deduped_text if dropped_lines else original_text,
        )
    assert result_df.count() == len(rows)


def make_indexed_documents_df(spark, rows):
    return table(
        spark,
        "number int, doc_id long, text string",
        [(i, *row) for i, row in enumerate(rows)],
    )


def test_dropped_lines_match_brute_force(spark):
    edge_case_lines = "\n".join(["é" * 39, "é" * 40, "É" * 40, "x" * 39 + " ", ""])
    rows = [
        (i, f"{generate_text(i, 20)}\n {FOOTER.upper()}\r\n{edge_case_lines}\n{FOOTER}")
        for i in range(5)
    ]
    rows += [(10 + i, f"{'four times ' * 5}\n" * 3) for i in range(4)]
    rows += [
        (20, FOOTER),
        (21, "\n".join([FOOTER, "own"] * 300)),
        (22, f"{FOOTER}\n{FOOTER}"),
        *make_edge_case_documents(),
    ]
    get_dropped_lines = find_dropped_lines_brute_force(rows)
    assert [get_dropped_lines(*rows[i]) for i in (0, 5, 9, 11)] == [
        [1, 3, 4, 7],
        [],
        [0],
        [],
    ]
    assert_deduplicated(
        drop_repeated_lines(make_indexed_documents_df(spark, rows)),
        rows,
        get_dropped_lines,
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rule = LineDedupRule(min_chars=3, min_documents=2)
    initial_rows = [(1, "aaa\nbbb"), (2, "aaa\nccc"), (None, "ddd")]
    new_rows = [
        (doc_id, "\n".join(["aaa", "bbb", "ddd", *(f"line {n}" for n in range(200))]))
        for doc_id in (3, 4)
    ]
    rows = initial_rows + new_rows
    docs_df = make_indexed_documents_df(spark, rows)

    LineIndex.empty(spark, rule, shards=3).insert(
        make_documents_df(spark, initial_rows)
    ).save(str(tmp_path / "index"))
    index_after_insert = LineIndex.load(spark, str(tmp_path / "index")).insert(docs_df)
    assert_deduplicated(
        index_after_insert.deduplicate(docs_df),
        rows,
        find_dropped_lines_brute_force(rows, rule),
    )

    index_after_delete = index_after_insert.delete(
        table(spark, "doc_id long", [(3,), (4,), (4,), (77,)])
    )
    assert_deduplicated(
        index_after_delete.deduplicate(docs_df),
        rows,
        find_dropped_lines_brute_force(initial_rows, rule),
    )
    assert sorted(row.n_docs for row in index_after_delete.counts.collect()) == [
        1,
        1,
        1,
        2,
    ]
    assert (
        sum(
            np.count_nonzero(np.frombuffer(row.tags, "<u2"))
            for row in index_after_delete.filters.collect()
        )
        == 1
    )


def test_other_columns_and_empty_tables_pass_through(spark):
    collect_checked_results(
        drop_repeated_lines(make_documents_df(spark, make_edge_case_documents())),
        make_edge_case_documents(),
    )
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, (2, 26_000)
    )
    cuckoo_filter = CuckooFilter.from_bytes(CuckooFilter.of(members).to_bytes())
    assert cuckoo_filter.contains(members).all()
    assert cuckoo_filter.contains(non_members).sum() < 15
    assert len(cuckoo_filter.to_bytes()) < 3 * len(members)
    cuckoo_filter.remove(members[:3000])
    assert cuckoo_filter.contains(members[3000:]).all()
    assert cuckoo_filter.contains(members[:3000]).sum() < 5
    assert not cuckoo_filter.add(non_members)
