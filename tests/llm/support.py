"""Helpers for building and checking small synthetic test corpora."""

import random
import string
from collections import Counter
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import SQL, assert_same_rows, make_df, collect_rows

# Column names the operators use themselves, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "band",
        "bits",
        "block",
        "bucket",
        "copies",
        "copy_number",
        "count",
        "digest",
        "document",
    ),
    *(
        "group",
        "kept",
        "key",
        "keys",
        "n_tokens",
        "part",
        "pos",
        "quality",
        "row",
        "score",
        "size",
    ),
    *("spans", "start", "stratum", "target", "text_id", "tokenizer", "word", "a.b"),
)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_from_rows(spark, list(enumerate(texts)))


def make_documents_from_rows(
    spark: SparkSession, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source[, lang]]) rows. It includes
    `CLASHING_COLUMNS`, so every test also covers column name collisions."""
    padded_rows = [(*row, *("web", "en")[len(row) - 2 :]) for row in rows]
    df = make_df(
        spark, "doc_id long, text string, source string, lang string", padded_rows
    )
    return with_clashing_columns(df).repartition(3, "doc_id")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(word_count: int, seed: int) -> str:
    return " ".join(random_words(word_count, seed))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by `doc_id`, which must be unique."""
    rows = collect_rows(df, "doc_id", *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def max_rows_per_task(df: DataFrame) -> int:
    partition_ids = collect_rows(df.withColumn("task", F.spark_partition_id()), "task")
    return max(Counter(partition_ids).values())


def as_tuples(spans: Sequence[dict]) -> list[tuple]:
    return [tuple(span.values()) for span in spans]


def assert_report_matches_sql(spark: SparkSession, report_fn, sf_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sf_dir}/documents.parquet").create_view("documents")
        expected = connection.sql(SQL[report_fn.__name__])
        actual_df = report_fn(spark, sf_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(collect_rows(actual_df), expected.fetchall())


def with_invalid_bytes(docs: DataFrame) -> DataFrame:
    """Deliberately corrupt each text by prepending a byte that makes it invalid UTF-8."""
    return docs.withColumn(
        "text", F.concat(F.unhex(F.lit("C3")).cast("string"), "text")
    )
