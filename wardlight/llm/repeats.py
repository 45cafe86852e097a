"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

The suffix array of a large corpus does not fit on one machine, so the work is partitioned. Texts
are split into overlapping pieces such that identical windows fall in pieces with the same key. A
piece with a unique key cannot contain a repeat. The rest are hash-partitioned by key into small
blocks, and each block's suffix array makes identical windows adjacent.

A hot key that is too frequent for one block is salted across several. Each of those blocks forwards
one instance of every distinct window to later passes, which key the windows on progressively more
bytes. Keying on all bytes creates one piece per window, so it is used last.
Hashes only determine which windows are compared; equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.anchors import Anchoring
from wardlight.llm.arrays import (
    Ragged,
    rechunk_batches,
    concat_ranges,
    true_runs,
    to_contiguous_array,
)
from wardlight.llm.corpus import document_bytes, sum_column
from wardlight.llm.scratch import ScratchDirectory
from wardlight.llm.shared_keys import KEYS_PER_TASK, find_shared_keys
from wardlight.llm.suffix_array import adjacent_lcp_lengths, suffix_array
from wardlight.operators.joins import broadcast_if_small, bitmap_prefilter
from wardlight.sources.folders import materialize

MIN_BYTES = 200
PIECES_PER_BLOCK = 1024

# Anchor length as a fraction of the window, for each pass. Later passes use the whole window.
_ANCHOR_FRACTIONS = (1 / 4, 3 / 4, 15 / 16)
_PIECES_PER_BATCH = 1 << 14
_PIECES_SCHEMA = "doc_id long, start long, key long, occurrences long, text binary"
# Null text marks a confirmed repeat. Spans with text must still be compared across blocks.
_SPANS_SCHEMA = "doc_id long, start long, end long, text binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    pieces_per_block: int = PIECES_PER_BLOCK,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Returns `doc_id`, `n_bytes`, `removed` (maximal UTF-8 byte ranges, as `start` and exclusive
    `end`) and `kept` (the remaining bytes; a range boundary may split a character). All occurrences
    are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Rows are handled
    as in `deduplicate_by_doc_id`, extra columns are ignored, and empty input returns no rows.
    `pieces_per_block` and `keys_per_task` control task size and do not affect the result.
    """
    if min_bytes < 1 or pieces_per_block < 4:
        raise ValueError(
            "min_bytes must be at least 1, and pieces_per_block at least 4"
        )
    texts = document_bytes(docs)
    with ScratchDirectory(docs.sparkSession) as scratch:
        spans_by_pass = _find_repeated_spans(
            texts, min_bytes, pieces_per_block, keys_per_task, scratch
        )
        spans = materialize(
            _merge_overlapping_spans(reduce(DataFrame.unionByName, spans_by_pass))
        )
    return (
        texts.join(broadcast_if_small(spans), "doc_id", "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "removed",
            _remove_byte_ranges(F.col("text"), F.col("removed")).alias("kept"),
        )
    )


def _find_repeated_spans(
    docs: DataFrame,
    window: int,
    pieces_per_block: int,
    keys_per_task: int,
    scratch: ScratchDirectory,
) -> Iterator[DataFrame]:
    """Yield one DataFrame of repeated spans per pass."""
    texts = docs.withColumns(
        {"text_id": F.col("doc_id"), "start": F.lit(0).cast("long")}
    )
    for pass_idx, anchor_fraction in enumerate(chain(_ANCHOR_FRACTIONS, repeat(1))):
        anchoring = Anchoring(window, ceil(anchor_fraction * window), seed=pass_idx)
        n_windows = sum_column(
            texts, F.greatest(F.length("text") - window + 1, F.lit(0))
        )
        expected_keys = int(n_windows / anchoring.windows_per_piece)
        shared_keys = find_shared_keys(
            texts, anchoring.keys, expected_keys, keys_per_task
        )
        shared_keys = scratch.store(
            shared_keys.filter(F.size("keys") > 0).drop("n_keys")
        )

        n_blocks = 1 + sum_column(shared_keys, F.size("keys")) // pieces_per_block
        n_salts = F.ceil(F.col("occurrences") / pieces_per_block)
        salt = F.pmod(F.xxhash64("doc_id", "start", F.lit(pass_idx)), n_salts)
        pieces = _cut(
            bitmap_prefilter(texts, shared_keys, "text_id").join(
                shared_keys, "text_id"
            ),
            anchoring,
        )
        bucketed_pieces = pieces.select(
            F.pmod(F.xxhash64("key", salt), n_blocks).alias("block"),
            (n_salts > 1).alias("is_spread"),
            *("doc_id", "start", "key", "text"),
        )
        spans = bucketed_pieces.groupBy("block").applyInArrow(
            lambda block: _find_repeats_in_block(block, window), _SPANS_SCHEMA
        )
        spans = scratch.store(
            spans.withColumn("text_id", F.monotonically_increasing_id())
        )
        yield spans.filter(F.col("text").isNull()).select("doc_id", "start", "end")
        texts = spans.filter(F.col("text").isNotNull()).drop("end")
        if texts.isEmpty():
            return


def _cut(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Split each text into pieces and keep those whose key is in its `keys` column."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            data = Ragged.of_bytes(chunk["text"])
            pieces = anchoring.pieces(data)
            shared_keys = Ragged.of_lists(chunk["keys"]).values
            keys = pieces.keys.view(np.int64)
            order = np.argsort(shared_keys)
            key_idx = order[
                np.searchsorted(shared_keys[order], keys) % len(shared_keys)
            ]
            occurrences = Ragged.of_lists(chunk["counts"]).values[key_idx]
            offsets = chunk["start"].to_numpy() - data.starts
            matched_idx = np.flatnonzero(shared_keys[key_idx] == keys)
            for indices in np.array_split(
                matched_idx, 1 + len(matched_idx) // _PIECES_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(pieces.rows[indices]),
                        "start": pieces.starts[indices] + offsets[pieces.rows[indices]],
                        "key": keys[indices],
                        "occurrences": occurrences[indices],
                        "text": _slice_bytes(
                            data.values, pieces.starts[indices], pieces.ends[indices]
                        ),
                    }
                )

    return texts.mapInArrow(extract_pieces, _PIECES_SCHEMA)


def _find_repeats_in_block(block: pa.Table, window: int) -> pa.Table:
    """Return a block's repeated spans and the spans to forward to the next pass.

    Pieces are deduplicated before sorting and terminated with 0xFF, which never occurs in UTF-8.
    Sorting skips unsalted keys whose pieces all have duplicates, since all their windows are
    already known to repeat.
    """
    encoded = to_contiguous_array(block["text"]).dictionary_encode()
    piece_ids = encoded.indices.to_numpy()
    rows_by_piece = Ragged.of_lengths(np.argsort(piece_ids), np.bincount(piece_ids))
    distinct = Ragged.of_bytes(encoded.dictionary)
    pieces = Ragged.of_lengths(
        np.insert(distinct.values, distinct.ends, 0xFF), distinct.lengths + 1
    )
    data = pieces.values

    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(pieces.starts, distinct.lengths - window + 1)] = True
    distinct_rows = rows_by_piece.values[rows_by_piece.starts]
    keys, is_salted = (
        block[name].to_numpy()[distinct_rows] for name in ("key", "is_spread")
    )
    needs_sort = np.isin(keys, keys[(rows_by_piece.lengths == 1) | is_salted])
    positions = concat_ranges(pieces.starts[needs_sort], pieces.lengths[needs_sort])
    order = positions[suffix_array(data[positions], window)]
    order = order[is_window_start[order]]
    equals_next = adjacent_lcp_lengths(data, order, window) == window

    is_repeated = is_window_start & np.repeat(rows_by_piece.lengths > 1, pieces.lengths)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    is_forwarded = np.zeros(len(data), bool)
    is_group_start = np.append(True, ~equals_next)[: len(order)]
    is_forwarded[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    is_forwarded &= np.repeat(is_salted, pieces.lengths)

    def build_spans(window_mask: np.ndarray, with_text: bool) -> pa.Table:
        starts, stops = true_runs(window_mask)
        ends = stops + window - 1
        piece_idx = np.searchsorted(pieces.ends, starts, side="right")
        counts = (
            np.ones_like(piece_idx) if with_text else rows_by_piece.lengths[piece_idx]
        )
        rows = rows_by_piece.values[
            concat_ranges(rows_by_piece.starts[piece_idx], counts)
        ]
        offsets = block["start"].to_numpy()[rows] - np.repeat(
            pieces.starts[piece_idx], counts
        )
        texts = (
            _slice_bytes(data, starts, ends)
            if with_text
            else pa.nulls(len(rows), pa.binary())
        )
        return pa.table(
            {
                "doc_id": block["doc_id"].take(rows),
                "start": np.repeat(starts, counts) + offsets,
                "end": np.repeat(ends, counts) + offsets,
                "text": texts,
            }
        )

    return pa.concat_tables(
        [build_spans(is_repeated, False), build_spans(is_forwarded, True)]
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([raw[start:end] for start, end in ranges], pa.binary())


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], F.lit(0).cast("long"))
    ends = F.array_append(ranges["start"], F.length(data).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.array_join(segments.cast("array<string>"), "").cast("binary")
