"""Exact deduplication using an extendible hash index on shared storage (Fagin et al. 1979).

A directory maps the leading bits of a text's hash to a bucket. Buckets split when over capacity, and
the directory doubles when a split exceeds its global depth. The task that owns a bucket's key range
chains texts by key and compares their bytes, so hash collisions never merge different texts.

Splitting cannot separate duplicates of the same text. A bucket skewed by duplicates gets overflow
pages instead, which are processed independently and then merged level by level.

A text with a unique key needs no comparison. Unless the index is built for later lookups, its entry
is routed to its bucket without the text, so most of the corpus is never shuffled.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.arrays import rechunk_batches, run_starts
from wardlight.llm.corpus import document_bytes, sum_column
from wardlight.llm.scratch import ScratchDirectory
from wardlight.operators.joins import broadcast_if_small, bitmap_prefilter, look_up
from wardlight.sources.folders import (
    materialize,
    read_metadata_file,
    write_metadata_file,
)

# The directory has at most 2**22 slots, enough for 100 TB in buckets of 24 MB.
MAX_DEPTH = 22
_SPARE_BITS = 2
_ENTRY_BYTES = 64
_PAGES_PER_MERGE = 16
_MEASURED_SCHEMA = "doc_id long, key long, load long, text_sha256 string"
_BUCKETED_SCHEMA = (
    "bucket long, pages long, key long, text binary, text_sha256 string, doc_id long"
)
_ROUTED_SCHEMA = f"page long, {_BUCKETED_SCHEMA}, copies long"
_ENTRIES_SCHEMA = f"{_ROUTED_SCHEMA}, members array<long>"


@dataclass(frozen=True)
class HashingConfig:
    """Hash index settings. Texts are compared byte for byte, after lowercasing A-Z if `fold_case`.

    A bucket holds `bucket_bytes` of distinct text. Neither that nor `key_bits` affects the result.
    """

    fold_case: bool = True
    bucket_bytes: int = 8 << 20
    key_bits: int = 64

    def keyed(self, column: pa.Array) -> tuple[list[bytes], np.ndarray]:
        texts = [
            text.lower() if self.fold_case else text for text in column.to_pylist()
        ]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)
        )
        return texts, hashes << (64 - self.key_bits)


@dataclass(frozen=True)
class Directory:
    """An extendible hash directory, where slot i holds the bucket id for keys with bit prefix i.

    A bucket id is a 1 bit followed by the prefix its keys share, so it encodes the bucket's local
    depth, and bucket b splits into 2b and 2b + 1.
    """

    slots: np.ndarray

    @classmethod
    def of_buckets(cls, buckets: list[int]) -> "Directory":
        depths = np.log2(buckets).astype(int)
        return cls(np.repeat(np.array(buckets, np.int32), 1 << (depths.max() - depths)))

    @classmethod
    def grown_for(cls, histogram: np.ndarray, capacity: int) -> "Directory":
        """Start with one bucket and split until each fits `capacity` or spans one histogram bin."""
        directory = cls.of_buckets([1])
        while True:
            slots = directory.slots
            needs_split = (directory.loads(histogram)[slots] > capacity) & (
                slots < len(histogram)
            )
            if not needs_split.any():
                return directory
            directory = directory.split(slots[needs_split])

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def buckets(self) -> list[int]:
        return self.slots[run_starts(self.slots)].tolist()

    def split(self, buckets: np.ndarray) -> "Directory":
        if buckets.max() >= len(self.slots):
            return Directory(np.repeat(self.slots, 2)).split(buckets)
        slots = self.slots.copy()
        indices = np.flatnonzero(np.isin(self.slots, buckets))
        local_depths = np.log2(slots[indices]).astype(int)
        slots[indices] = (len(slots) + indices) >> (self.depth - local_depths - 1)
        return Directory(slots)

    def loads(self, histogram: np.ndarray) -> np.ndarray:
        """Return the sum of the histogram bins in each bucket, indexed by bucket id."""
        return np.bincount(
            self.slots, histogram.reshape(len(self.slots), -1).sum(axis=1)
        )

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        return self.slots[keys >> 1 >> (63 - self.depth)].astype(np.int64)


def find_exact_duplicates(
    docs: DataFrame, config: HashingConfig = HashingConfig()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    The largest id in each duplicate group is kept, and the digest covers the bytes as compared.
    Null text is treated as empty. Rows are first deduplicated by `deduplicate_by_doc_id`, extra
    columns are ignored, and empty input gives an empty result. Use `ExactIndex.build` to persist
    the index for later lookups.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        index = ExactIndex.build(docs, scratch.new_folder(), config, for_look_up=False)
        return materialize(index.groups())


class ExactIndex:
    """A persisted hash directory and bucket files, with one entry per distinct text per page."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        metadata_json = read_metadata_file(spark, f"{folder}/directory.json")
        if metadata_json is None:
            raise FileNotFoundError(f"{folder} holds no finished index")
        metadata = json.loads(metadata_json)
        self.hashing = HashingConfig(**metadata["hashing"])
        self.directory = Directory.of_buckets(metadata["buckets"])
        self.for_look_up = metadata.get("for_look_up", True)
        reader = spark.read.schema(_ENTRIES_SCHEMA)
        self.levels = [
            reader.parquet(f"{folder}/level-{n}") for n in range(metadata["levels"])
        ]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        config: HashingConfig = HashingConfig(),
        for_look_up: bool = True,
    ) -> "ExactIndex":
        """Build an index of the documents in `folder`, which must not already contain one.

        If `for_look_up` is false, only the texts of duplicate candidates are shuffled and stored.
        """
        spark = docs.sparkSession
        texts = document_bytes(docs)
        with ScratchDirectory(spark) as scratch:
            doc_hashes = scratch.store(_hash_and_measure(texts, config))
            size_aggs = F.max("load").alias("once"), F.sum("load").alias("in_all")
            key_sizes = scratch.store(doc_hashes.groupBy("key").agg(*size_aggs))
            distinct_bytes, total_bytes = _key_space_histogram(key_sizes, config)
            directory = Directory.grown_for(distinct_bytes, config.bucket_bytes)
            page_bytes = np.maximum(
                directory.loads(distinct_bytes), config.bucket_bytes
            )
            page_counts = np.maximum(
                directory.loads(total_bytes) // page_bytes, 1
            ).astype(np.int32)

            if for_look_up:
                routed_df = _route(texts, config, directory, page_counts)
            else:
                candidates = bitmap_prefilter(
                    doc_hashes, key_sizes.filter("in_all > once"), "key"
                )
                candidates = scratch.store(candidates.select("doc_id"))
                candidate_ids = broadcast_if_small(candidates)
                candidate_texts = bitmap_prefilter(texts, candidates, "doc_id").join(
                    candidate_ids, "doc_id", "left_semi"
                )
                unique_hashes = doc_hashes.join(candidate_ids, "doc_id", "left_anti")
                routed_df = _route(candidate_texts, config, directory, page_counts)
                routed_df = routed_df.union(
                    _route_without_text(unique_hashes, directory, page_counts)
                )
            n_levels = _write_merge_levels(routed_df, page_counts.max(), folder)
        metadata = {
            "hashing": asdict(config),
            "buckets": directory.buckets(),
            "levels": n_levels,
            "for_look_up": for_look_up,
        }
        write_metadata_file(spark, f"{folder}/directory.json", json.dumps(metadata))
        return cls(spark, folder)

    def groups(self) -> DataFrame:
        """Return the indexed documents' duplicate groups, as in `find_exact_duplicates`."""
        result_cols = ["keep_id", "group_size", "text_sha256"]
        resolved = None
        for entries in reversed(self.levels):
            groups = entries.withColumnsRenamed(
                {"doc_id": "keep_id", "copies": "group_size"}
            )
            groups = groups.filter("pages = 1").select("members", *result_cols)
            if resolved is not None:
                partial_groups = entries.filter("pages > 1").select("doc_id", "members")
                groups = groups.unionByName(
                    partial_groups.join(resolved, "doc_id").drop("doc_id")
                )
            resolved = groups.select(F.explode("members").alias("doc_id"), *result_cols)
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return resolved.select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` in `docs` with the `keep_id` of its matching indexed text, if any.

        Index entries are prefiltered by the documents' keys before any shuffle, and duplicates of
        one text are never concentrated in a single task. Nulls and duplicate ids are handled as in
        `find_exact_duplicates`.
        """
        if not self.for_look_up:
            raise ValueError(
                "this index was built without the texts that a look-up compares"
            )
        page_counts = np.ones(2 * len(self.directory.slots), np.int8)
        routed_df = _route(
            document_bytes(docs), self.hashing, self.directory, page_counts
        )
        entries = reduce(DataFrame.union, self.levels).filter("pages = 1")
        entries = entries.select("key", "text", F.col("doc_id").alias("keep_id"))
        with ScratchDirectory(docs.sparkSession) as scratch:
            probes = scratch.store(routed_df.select("doc_id", "key", "text"))
            candidates = scratch.store(bitmap_prefilter(entries, probes, "key"))
            matches = look_up(probes, candidates, ["key", "text"])
            return materialize(matches.select("doc_id", "keep_id"))


def _hash_and_measure(texts: DataFrame, config: HashingConfig) -> DataFrame:
    """Compute each document's hash key, SHA-256 digest and index entry size in bytes."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            normalised, keys = config.keyed(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "key": keys.view(np.int64),
                    "load": [len(text) + _ENTRY_BYTES for text in normalised],
                    "text_sha256": _sha256_digests(normalised),
                }
            )

    return texts.mapInArrow(hash_batches, _MEASURED_SCHEMA)


def _sha256_digests(texts: list[bytes]) -> list[str]:
    return [hashlib.sha256(text).hexdigest() for text in texts]


def _key_space_histogram(key_sizes: DataFrame, config: HashingConfig) -> np.ndarray:
    """Return the distinct and total text bytes in equal-width bins of the key space, using a few
    bins per required bucket."""
    required_bits = (
        sum_column(key_sizes, F.col("once")) // config.bucket_bytes
    ).bit_length()
    bits = min(required_bits + _SPARE_BITS, MAX_DEPTH)
    bins = (
        key_sizes.groupBy(F.shiftrightunsigned("key", 64 - bits))
        .sum("once", "in_all")
        .toArrow()
    )
    histogram = np.zeros((2, 1 << bits))
    histogram[:, bins[0].to_numpy()] = bins[1].to_numpy(), bins[2].to_numpy()
    return histogram


def _route(
    texts: DataFrame,
    config: HashingConfig,
    directory: Directory,
    page_counts: np.ndarray,
) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            normalised, keys = config.keyed(chunk["text"])
            yield _assign_buckets(
                directory,
                page_counts,
                keys,
                normalised,
                _sha256_digests(normalised),
                chunk["doc_id"],
            )

    return _assign_pages(texts.mapInArrow(route_batches, _BUCKETED_SCHEMA))


def _route_without_text(
    doc_hashes: DataFrame, directory: Directory, page_counts: np.ndarray
) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            texts = pa.nulls(len(batch), pa.binary())
            yield _assign_buckets(
                directory,
                page_counts,
                keys,
                texts,
                batch["text_sha256"],
                batch["doc_id"],
            )

    return _assign_pages(doc_hashes.mapInArrow(route_batches, _BUCKETED_SCHEMA))


def _assign_buckets(
    directory: Directory,
    page_counts: np.ndarray,
    keys: np.ndarray,
    *payload: pa.Array | list,
) -> pa.RecordBatch:
    buckets = directory.buckets_of(keys)
    columns = [
        buckets,
        page_counts[buckets].astype(np.int64),
        keys.view(np.int64),
        *payload,
    ]
    return pa.record_batch(
        columns, ["bucket", "pages", "key", "text", "text_sha256", "doc_id"]
    )


def _assign_pages(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"page": F.pmod(F.xxhash64("doc_id"), "pages"), "copies": F.lit(1)}
    )


def _write_merge_levels(df: DataFrame, max_pages: int, folder: str) -> int:
    """Deduplicate and merge pages until each bucket has one. Return the number of levels written."""
    n_levels = 1
    while _PAGES_PER_MERGE ** (n_levels - 1) < max_pages:
        n_levels += 1
    for level in range(n_levels):
        entries = df.groupBy("bucket", "page").applyInArrow(
            _deduplicate_page, _ENTRIES_SCHEMA
        )
        entries.write.parquet(f"{folder}/level-{level}", compression="zstd")
        level_df = df.sparkSession.read.schema(_ROUTED_SCHEMA).parquet(
            f"{folder}/level-{level}"
        )
        df = level_df.filter("pages > 1").withColumns(
            {
                "page": F.floor(F.col("page") / _PAGES_PER_MERGE),
                "pages": F.ceil(F.col("pages") / _PAGES_PER_MERGE),
            }
        )
    return n_levels


@dataclass
class _Entry:
    """A distinct text within a page, with the row index of its first occurrence."""

    row: int
    text: bytes | None
    copies: int = 0
    members: list[int] = field(default_factory=list)


def _deduplicate_page(page: pa.Table) -> pa.Table:
    """Return one entry per distinct text in the page, using the largest member id as `doc_id`."""
    chains: dict[int, list[_Entry]] = defaultdict(list)
    columns = (page[name].to_pylist() for name in ("key", "text", "doc_id", "copies"))
    for row, (key, text, doc_id, copies) in enumerate(zip(*columns, strict=True)):
        entry = next((entry for entry in chains[key] if entry.text == text), None)
        if entry is None:
            chains[key].append(entry := _Entry(row, text))
        entry.copies += copies
        entry.members.append(doc_id)
    entries = [entry for key in sorted(chains) for entry in chains[key]]
    return (
        page.select(["page", "bucket", "pages", "key", "text", "text_sha256"])
        .take([entry.row for entry in entries])
        .append_column("doc_id", pa.array([max(entry.members) for entry in entries]))
        .append_column("copies", pa.array([entry.copies for entry in entries]))
        .append_column("members", pa.array([entry.members for entry in entries]))
    )
