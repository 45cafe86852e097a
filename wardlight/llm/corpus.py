"""Helpers for selecting documents while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import broadcast_if_small
from wardlight.sources.folders import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped because results could not reference them. Rows that share an id
    are treated as versions of one document, and the one whose text sorts last is kept.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    deduped_docs = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .select(F.struct("*").alias("row"))
        .groupBy("row.doc_id")
        .agg(
            F.max_by("row", F.struct("row.text", F.col("row").cast("string"))).alias(
                "row"
            )
        )
        .select("row.*")
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    return _match_column_order(docs, unique_docs.unionByName(deduped_docs))


def document_bytes(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and return `doc_id` with `text` as UTF-8 bytes (empty if null)."""
    return deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose id is not in `excluded_docs`, which should be materialized."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return _match_column_order(docs, docs.join(excluded_ids, "doc_id", "left_anti"))


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows using a hash of all columns.

    Rows are prefiltered to about twice that many; otherwise every task would return `max_rows` rows.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    candidates = df.filter(F.pmod(row_hash, max(df.count(), 1)) < 2 * max_rows)
    return candidates.distinct().orderBy(row_hash).limit(max_rows)


def _match_column_order(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name.replace('`', '``')}`" for name in reference_df.columns))
