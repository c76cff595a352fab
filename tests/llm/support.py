"""Small synthetic corpora and helpers for the operator tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.llm.corpus import MAX_DOC_ID

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "doc_key",
    "text_key",
    "data",
    "start",
    "size",
    "label",
    "score",
    "fingerprint",
    "n_words",
    "kept",
    "a.b",
]


def table(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mé", "nu", "pi", "ra", "so", "tü", "ve", "zo"]
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Return documents with null, empty, blank and very long texts; null, negative and reused ids; a duplicate row."""
    shared_text = generate_text(901, 60)
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c"),
        (first_id + 3, "Één WORD\x00 \U0001f600"),
        (first_id + 4, generate_text(902, 30_000)),
        (first_id + 5, shared_text),
        (first_id + 5, shared_text),
        (first_id + 5, generate_text(903, 40)),
        (None, shared_text),
        (None, generate_text(904, 40)),
        (None, None),
        (-first_id, "a" * 700),
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def doc_id_sort_key(doc_id: int | None) -> int:
    return MAX_DOC_ID if doc_id is None else doc_id


def collect_checked_results(
    result_df: DataFrame, expected_rows: list[Document]
) -> list:
    """Collect the result, asserting that it has the expected rows and that the input columns are preserved."""
    actual_rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row.doc_id, row.text) for row in actual_rows) == Counter(
        expected_rows
    )
    assert all(row.doc_key == row.data == row["a.b"] == "mine" for row in actual_rows)
    return actual_rows
