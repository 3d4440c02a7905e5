"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import specifications
from tests.support import assert_same_rows, open_source, collect_sorted_rows

SYLLABLES = "ka lo mi ren tu sha vel or in ba the do".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "nul\x00in\x00side",
    "no\u00a0break\u2028line\x1c\x85 ",
    "İstanbul ǅ ß ﬁ e\u0301",
    "漢字かな交じり文 😀👩\u200d👩\u200d👧",
    "<s> </s> <unk> <0x0A> <|endoftext|> \u2581 \u2581\u2581a",
    "it's  they'll 'RE 12345 3.14\r\n\r\n    indented   ",
]

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row key kept digest text_hash block size copies origin features score trusted words component
    token_ids n_tokens lang_pred host path rule verdict address token page count repeat lot a.b""".split()


def generate_text(
    rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    """Create a documents DataFrame with optional extra string columns. IDs default to a sequence starting at 0."""
    texts = list(texts)
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            **string_columns,
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def open_corpus(folder: str) -> duckdb.DuckDBPyConnection:
    connection = open_source(folder)
    for name in ("documents", "labels", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_sql(spark, query, folder: str) -> None:
    """Assert that a query returns the same rows as its reference SQL."""
    expected = open_corpus(folder).sql(specifications.load_fixed_columns_sql(query))
    assert_same_rows(
        collect_sorted_rows(query(spark, folder), *expected.columns),
        expected.fetchall(),
    )


def read_sample_texts(folder: str) -> list[tuple[int, str]]:
    return (
        open_corpus(folder)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
