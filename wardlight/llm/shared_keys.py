"""Find and count each text's fingerprints that occur more than once in the corpus.

A corpus has hundreds of fingerprints per text and nearly all are unique, so one row per key would
be several times the size of the text. Instead, keys are shuffled packed, at about eight bytes each:

1. Texts are grouped into blocks. Each block pre-aggregates its keys and sends one request to each
   shard of the key space. A key is sent once per block, however many of its texts contain it.
2. Each shard sums the counts and responds only for keys that occur more than once.
3. Each block maps the responses to its texts, using a manifest passed through step 2 unchanged.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlight.llm.arrays import Ragged, rechunk_batches, run_starts

KEYS_PER_TASK = 1 << 21

# In requests and responses, `holders` stores a key's text index if it occurs once in the block, or
# else its negated block count. Responses add each key's corpus count. A manifest stores the text
# index of every occurrence of keys repeated within the block, plus each text's id and key count.
_MAX_TEXT_INDEX = np.iinfo(np.int16).max
_PACKED_COLUMNS = ("high_bits", "low_bits", "holders", "counts", "text_ids")
_MESSAGE_SCHEMA = "shard long, block long, " + ", ".join(
    f"{name} binary" for name in _PACKED_COLUMNS
)
_RESULT_SCHEMA = "text_id long, n_keys long, keys array<long>, counts array<long>"

KeyExtractor = Callable[[pa.Array], Ragged]


def find_shared_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    expected_keys: int,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return `n_keys`, the repeated `keys` and their corpus `counts` for each unique `text_id`.

    `extract_keys` maps the `text` column to uniformly distributed uint64 keys. `expected_keys` only
    sets the number of shards. A task needs about 80 * `keys_per_task` bytes of memory, and messages
    are packed efficiently as long as `keys_per_task` squared far exceeds `expected_keys`.
    """
    min_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(min_shards, 2 * expected_keys // keys_per_task)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_ids, keys in _iter_key_blocks(batches, extract_keys, keys_per_task):
            yield from _build_shard_requests(text_ids, keys, n_shards).to_batches()

    # Sort so that a retried task produces identical blocks.
    sorted_texts = texts.select("text_id", "text").sortWithinPartitions("text_id")
    requests = sorted_texts.mapInArrow(emit_requests, _MESSAGE_SCHEMA)
    responses = requests.groupBy("shard").applyInArrow(
        _count_shard_keys, _MESSAGE_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(
        _collect_keys_by_text, _RESULT_SCHEMA
    )


def _iter_key_blocks(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor, max_keys: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    def flush(buffer: list[tuple]) -> tuple[np.ndarray, Ragged]:
        text_ids, keys, lengths = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        return text_ids, Ragged.of_lengths(keys, lengths)

    buffer, n_texts, n_keys = [], 0, 0
    for chunk in rechunk_batches(batches):
        if n_keys >= max_keys or n_texts + len(chunk) > _MAX_TEXT_INDEX:
            yield flush(buffer)
            n_texts = n_keys = 0
        keys = extract_keys(chunk["text"])
        buffer.append((chunk["text_id"].to_numpy().copy(), keys.values, keys.lengths))
        n_texts = n_texts + len(chunk)
        n_keys = n_keys + len(keys.values)
    if buffer:
        yield flush(buffer)


def _build_shard_requests(
    text_ids: np.ndarray, block: Ragged, n_shards: int
) -> pa.Table:
    """Build a block's per-shard requests and its manifest, which gets a shard id no key maps to."""
    holders = np.repeat(np.arange(len(block), dtype=np.int16), block.lengths)
    holders = holders[np.argsort(block.values)]
    keys = np.sort(block.values)
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    is_first, is_repeated = is_first[:-1], ~(is_first[:-1] & is_first[1:])

    repeated_keys = Ragged.of_lengths(keys[is_repeated], [is_repeated.sum()])
    per_text = {"counts": [block.lengths.tobytes()], "text_ids": [text_ids.tobytes()]}
    block_id = text_ids[:1]
    manifest = _pack_messages(
        ~abs(block_id >> 1), block_id, repeated_keys, holders[is_repeated], **per_text
    )

    counts = np.diff(run_starts(repeated_keys.values), append=len(repeated_keys.values))
    holders[is_first & is_repeated] = -np.minimum(counts, _MAX_TEXT_INDEX)
    keys, holders = keys[is_first], holders[is_first]
    lower_bounds = np.arange(n_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_shards
    )
    lengths = np.diff(np.searchsorted(keys, lower_bounds), append=len(keys))
    shard_ids = np.flatnonzero(lengths)
    keys_by_shard = Ragged.of_lengths(keys, lengths[shard_ids])
    requests = _pack_messages(
        shard_ids, block_id.repeat(len(shard_ids)), keys_by_shard, holders
    )
    return pa.concat_tables([manifest, requests])


def _count_shard_keys(messages: pa.Table) -> pa.Table:
    if messages["text_ids"][0].is_valid:
        return messages
    keys, holders = _unpack_messages(messages)
    order = np.argsort(keys.values)
    group_starts = run_starts(keys.values[order])
    sums = np.add.reduceat(np.maximum(-holders[order], 1), group_starts, dtype=np.int64)
    counts = np.empty(len(order), np.int64)
    counts[order] = np.repeat(sums, np.diff(group_starts, append=len(order)))

    is_repeated = counts > 1
    lengths = keys.sums(is_repeated)
    headers = messages.select(["shard", "block"]).filter(lengths > 0)
    shared_keys = Ragged.of_lengths(keys.values[is_repeated], lengths[lengths > 0])
    packed_counts = Ragged(counts[is_repeated], shared_keys.bounds).to_binary()
    return _pack_messages(
        *headers.columns, shared_keys, holders[is_repeated], counts=packed_counts
    )


def _collect_keys_by_text(messages: pa.Table) -> pa.Table:
    manifest = messages.filter(messages["text_ids"].is_valid())
    responses = messages.filter(messages["text_ids"].is_null()).sort_by("shard")
    text_ids = Ragged.of_bytes(manifest["text_ids"]).values.view(np.int64)
    shared_keys, holders = _unpack_messages(responses)
    counts = Ragged.of_bytes(responses["counts"]).values.view(np.int64)
    manifest_keys, manifest_holders = _unpack_messages(manifest)

    singletons = np.flatnonzero(holders >= 0)
    key_idx = np.concatenate(
        [singletons, np.searchsorted(shared_keys.values, manifest_keys.values)]
    )
    holders = np.concatenate([holders[singletons], manifest_holders])
    key_idx = key_idx[np.argsort(holders, kind="stable")]
    lengths = np.bincount(holders, minlength=len(text_ids))
    return pa.table(
        {
            "text_id": text_ids,
            "n_keys": Ragged.of_bytes(manifest["counts"]).values.view(np.int64),
            "keys": Ragged.of_lengths(
                shared_keys.values[key_idx].view(np.int64), lengths
            ).to_lists(),
            "counts": Ragged.of_lengths(counts[key_idx], lengths).to_lists(),
        }
    )


def _pack_messages(
    shard, block, keys: Ragged, holders: np.ndarray, **extra_columns
) -> pa.Table:
    """Pack sorted keys into messages, storing the repetitive high bits separately to compress well."""
    key_parts = keys.values.view(np.uint16).reshape(-1, 4)
    per_key = {
        "high_bits": key_parts[:, 3],
        "low_bits": key_parts[:, :3],
        "holders": holders,
    }
    columns = {
        name: Ragged(values, keys.bounds).to_binary()
        for name, values in per_key.items()
    }
    null_columns = dict.fromkeys(_PACKED_COLUMNS, pa.nulls(len(keys), pa.binary()))
    return pa.table(
        {"shard": shard, "block": block, **null_columns, **columns, **extra_columns}
    )


def _unpack_messages(messages: pa.Table) -> tuple[Ragged, np.ndarray]:
    high, low, holders = (
        Ragged.of_bytes(messages[name]) for name in _PACKED_COLUMNS[:3]
    )
    keys = np.hstack([low.values.reshape(-1, 6), high.values.reshape(-1, 2)]).view(
        np.uint64
    )
    return Ragged(keys.ravel(), holders.bounds // 2), holders.values.view(np.int16)
