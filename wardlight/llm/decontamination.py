"""Detect benchmark items in training documents, including reformatted or edited copies."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import rechunk_batches
from wardlight.llm.corpus import text_or_empty, sum_column, deduplicate_by_doc_id
from wardlight.llm.qgram_search import Normalised, PassageIndex
from wardlight.sources.folders import materialize

_MATCHES_SCHEMA = "doc_id long, item_id long, start long, end long, edits long"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it contains an item's passage within an edit distance limit.

    Case, punctuation and whitespace are ignored. A passage is any `passage_chars` consecutive
    characters of an item, so partial quotes also match. A shorter item is a single passage, but
    items under `min_chars` are skipped to avoid false positives. A passage of m characters allows
    up to `edit_rate` * m insertions, deletions and substitutions, and always fewer than m // `q`.

    The benchmark is split into blocks of about `passages_per_block` non-overlapping passages, and
    the corpus is scanned once per block. The block size does not affect the result.
    """

    passage_chars: int = 100
    edit_rate: float = 0.1
    min_chars: int = 32
    q: int = 8
    passages_per_block: int = 20_000

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars <= 2000:
            raise ValueError("expected 1 <= q <= min_chars <= passage_chars <= 2000")
        if not 0 <= self.edit_rate < 1 / self.q:
            raise ValueError(
                "q-grams can only find matches with fewer than 1/q edits a character"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find benchmark items (`item_id`, `text`) in documents.

    Returns one row per matching `doc_id` and `item_id`, with the minimum `edits` of any passage and
    the `start` and exclusive `end`, in code points, of the span covering all matched passages.

    Null and empty texts on either side never match. Duplicate items count once, and items without
    an id are reported with a null `item_id`. Documents are deduplicated by `deduplicate_by_doc_id`,
    extra columns are ignored, and the result is empty if either input is empty.
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    sections = materialize(_split_into_sections(benchmark, rule))
    n_passages = sum_column(sections, F.ceil(F.length("text") / rule.passage_chars))
    n_blocks = -(-n_passages // rule.passages_per_block)
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for block_id in range(n_blocks):
        block = sections.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        if len(block):
            match_dfs.append(materialize(_search_benchmark_block(texts, block, rule)))
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(
            *(F.min(name).alias(name) for name in ("edits", "start")),
            F.max("end").alias("end"),
        )
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `contaminated`, `n_items`, `item_ids` and `fewest_edits` for every `doc_id`, including
    clean documents. Null, duplicate and empty inputs are handled as in `find_benchmark_matches`.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sort_array(F.collect_list(F.struct("item_id"))["item_id"]).alias(
                "item_ids"
            ),
            F.min("edits").alias("fewest_edits"),
        )
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "fewest_edits",
    )


def _split_into_sections(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Split items into bounded-length sections that overlap so each passage fits fully in one."""
    step = 3 * rule.passage_chars
    overlap = rule.passage_chars - 1

    def split_text(text: str) -> list[str]:
        text = Normalised.of([text]).as_text()
        starts = range(0, max(len(text) - overlap, 1), step)
        return [text[start : start + step + overlap] for start in starts]

    @F.arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(split_text, texts.to_pylist()), pa.list_(pa.string()))

    section_col = F.explode(split_texts(F.make_valid_utf8(text_or_empty()))).alias(
        "text"
    )
    return (
        benchmark.select(F.col("item_id").cast("long"), section_col)
        .distinct()
        .filter(F.length("text") >= rule.min_chars)
    )


def _search_benchmark_block(
    texts: DataFrame, block: pa.Table, rule: ContaminationRule
) -> DataFrame:
    """Search for one block's passages, sending the block to each task to avoid a document shuffle."""

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(
            block["text"].to_pylist(), rule.q, rule.edit_rate, rule.passage_chars
        )
        padding = 2 * index.band_width
        for chunk in rechunk_batches(batches):
            normalised = Normalised.of(chunk["text"].to_pylist(), padding)
            section, start, end, edits = index.matches(normalised.characters).T
            first_pos = normalised.origins[start]
            last_pos = normalised.origins[end - 1]
            row = np.searchsorted(normalised.text_starts, last_pos, side="right") - 1
            doc_start = normalised.text_starts[row]
            doc_length = np.diff(normalised.text_starts)[row] - padding
            yield from pa.table(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "item_id": block["item_id"].take(section),
                    "start": np.maximum(first_pos - doc_start, 0),
                    "end": np.minimum(last_pos + 1 - doc_start, doc_length),
                    "edits": edits,
                }
            ).to_batches()

    return texts.mapInArrow(find_passages, _MATCHES_SCHEMA)
