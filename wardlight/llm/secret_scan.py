"""Credential scanning with a trigram inverted index, using only native Spark expressions.

Each rule's pattern is compiled to a Boolean trigram query. Postings are bitmaps over blocks of 64
document ids, so a query takes a few bitwise operations per block and frequent trigrams do not cause
partition skew. A pattern then runs only on the documents that satisfy its query. A rule with no
required trigrams runs on every document.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.functions.bitsets import bit_mask
from wardlight.llm.spans import Rule, sort_spans, mask_spans
from wardlight.llm.trigram_queries import Query, trigram_query
from wardlight.operators.joins import look_up
from wardlight.sources.folders import materialize
from wardlight.sources.literals import literal_rows

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

CORE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda text: F.length(F.regexp_extract(text, _ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)
DEFAULT_RULES = CORE_RULES + FORMAT_RULES


def scan_for_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, the `spans` matched by the rules, and the `masked` text.

    Spans are sorted by start offset, then by rule. `index` must be the output of
    `build_trigram_index` for the same documents. If it is omitted, only the postings that the rules
    need are built.

    Null or empty text has no spans and is returned unchanged. Every input row produces a result,
    even if its id is null or duplicated. Extra columns are ignored, and empty input returns no rows.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = build_trigram_index(docs) if index is None else index
    candidates = materialize(find_candidate_blocks(postings, queries))

    def is_candidate(query_idx: int) -> Column | bool:
        bitmap = F.try_element_at("documents_by_query", F.lit(query_idx))
        return (
            queries[query_idx] is None
            or bitmap.bitwiseAND(bit_mask(_indexed_id())) != 0
        )

    text = F.col("text")
    spans = F.concat(
        *(rule.spans(text, is_candidate(i)) for i, rule in enumerate(rules))
    )
    return (
        look_up(docs.select("doc_id", "text", _block_id()), candidates, ["block"])
        .withColumn("spans", sort_spans(spans, [rule.kind for rule in rules]))
        .select("doc_id", "spans", mask_spans(text, F.col("spans")).alias("masked"))
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings with one bitmap of matching `documents` per `trigram` and `block` of 64 ids.

    A trigram is three UTF-8 bytes, identified by its CRC-32, which is collision-free at that length.
    """
    doc_bytes = docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    positions = F.sequence(F.lit(1), F.length("bytes") - 2)
    return (
        doc_bytes.filter(F.length("bytes") >= 3)
        .withColumn("place", F.explode(positions))
        .groupBy(
            F.crc32(F.substring("bytes", F.col("place"), 3)).alias("trigram"),
            _block_id(),
        )
        .agg(F.bit_or(bit_mask(_indexed_id())).alias("documents"))
    )


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[Query | None]
) -> DataFrame:
    """Return each `block` with candidates; `documents_by_query` maps query index to their bitmap."""
    query_trigrams = [
        (zlib.crc32(trigram), query_idx, term_idx, len(term), clause_idx)
        for query_idx, query in enumerate(queries)
        for term_idx, term in enumerate(query or ())
        for clause_idx, clause in enumerate(term)
        for trigram in clause
    ]
    schema = StructType.fromDDL(
        "trigram long, query int, term int, clauses int, clause int"
    )
    doc_bitmap = F.col("documents")
    return (
        index.filter(F.col("trigram").isin(sorted({row[0] for row in query_trigrams})))
        .repartition("block")
        .join(
            F.broadcast(literal_rows(index.sparkSession, query_trigrams, schema)),
            "trigram",
        )
        .groupBy("block", "query", "term", "clauses", "clause")
        .agg(F.bit_or(doc_bitmap).alias("documents"))
        .groupBy("block", "query", "term", "clauses")
        .agg(
            F.bit_and(doc_bitmap).alias("documents"), F.count("*").alias("clauses_met")
        )
        .filter((F.col("clauses_met") == F.col("clauses")) & (doc_bitmap != 0))
        .groupBy("block", "query")
        .agg(F.bit_or(doc_bitmap).alias("documents"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("query", doc_bitmap)).alias("entries"))
        .select("block", F.map_from_entries("entries").alias("documents_by_query"))
    )


def _indexed_id() -> Column:
    """Return the numeric index id. Colliding rows share postings, which only adds candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def _block_id() -> Column:
    return F.shiftright(_indexed_id(), 6).alias("block")
