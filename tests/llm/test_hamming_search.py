import random

import pytest
from pyspark.sql.functions import col

from morrowatt.llm.hamming_search import find_nearest_codes, sign_code
from tests.llm.support import table, with_conflicting_columns

CODES_SCHEMA = "id long, code binary"


def find_neighbors_brute_force(rows, queries, k):
    def normalize_codes(code_rows):
        min_code_by_id = dict(
            sorted((row for row in code_rows if None not in row), reverse=True)
        )
        return {
            row_id: int.from_bytes(code.ljust(64, b"\0"))
            for row_id, code in min_code_by_id.items()
        }

    return sorted(
        (query_id, rank + 1, neighbor_id, distance)
        for query_id, query_code in normalize_codes(queries).items()
        for rank, (distance, neighbor_id) in enumerate(
            sorted(
                ((query_code ^ code).bit_count(), row_id)
                for row_id, code in normalize_codes(rows).items()
            )[:k]
        )
    )


def run_search(spark, rows, queries, k, **options):
    result_df = find_nearest_codes(
        with_conflicting_columns(table(spark, CODES_SCHEMA, rows)),
        table(spark, CODES_SCHEMA, queries),
        k,
        **options
    )
    return sorted(map(tuple, result_df.collect()))


def test_search_over_cells_and_tiles_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, rng.randbytes(5)) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(300)]
    rows += [(900 + i, rows[20][1][:4] + bytes([i])) for i in range(200)]
    rows += [
        (None, b"\1"),
        (2000, None),
        (2020, b""),
        (-20, b"\xff"),
        rows[40],
        (40, b"\xff" * 5),
    ]
    queries = [row for row in rows if (row[0] or 0) % 20 == 0]
    assert run_search(
        spark, rows, queries, 7, tile_rows=64
    ) == find_neighbors_brute_force(rows, queries, 7)


def test_wide_codes_with_fewer_than_k_rows(spark):
    rows = [(1, bytes(24)), (2, b"\x11" * 24), (3, b"\x11" * 24)]
    queries = [(9, b"\x01" * 24)]
    assert run_search(spark, rows, queries, 5) == [
        (9, 1, 1, 24),
        (9, 2, 2, 24),
        (9, 3, 3, 24),
    ]


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, b"a")]), ([(1, b"a")], []), ([], [])]
)
def test_empty_input_returns_no_neighbors(spark, rows, queries):
    assert run_search(spark, rows, queries, 3) == []


def test_sign_codes(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, -0.1, 0.1, 5.0],),
        ([],),
        (None,),
    ]
    codes = (
        table(spark, "v array<float>", vectors).select(sign_code(col("v"))).collect()
    )
    assert [code for (code,) in codes] == [bytes([0b10000101, 0b10000000]), b"\0", None]
