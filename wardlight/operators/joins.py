"""Joins that handle null keys, key skew and inputs whose size is only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.bitsets import bit_mask
from wardlight.sources.folders import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEYS = 10_000
MAX_HOT_BYTES = 4096 * HOT_KEYS
_BYTES_PER_FIELD = 16
_FILTER_WORD_BITS = 20


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join (inner or any left type). Join keys appear once in the output."""
    right_aliases = {name: f"right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough, or a sort-merge hint otherwise.

    `rows` is scanned to measure its size, so it should be materialized. Spark assumes that anything
    derived from a large table is large, and would shuffle the other join side before learning the
    real size. The sort-merge hint stops Spark from underestimating a large input from its
    compressed file size and collecting it on the driver for a broadcast.
    """
    return rows.hint(
        "broadcast" if _estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES else "merge"
    )


def look_up(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join rows that cannot be pre-aggregated to a `lookup` table with one row per key.

    A small lookup is broadcast. For a large one, only the entries for hot keys are broadcast, and
    the remaining rows use a shuffle join. A key is hot if it accounts for at least 1 / `HOT_KEYS`
    of the rows, so there are at most `HOT_KEYS` of them. If their entries exceed `MAX_HOT_BYTES`,
    a salted join replaces the broadcast. Both DataFrames are scanned more than once and should be
    materialized or cheap to compute.
    """
    on = list(on)
    if _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, "left")
    key_hash = _key_hash(rows, on)
    num_rows = rows.count()
    key_counts = rows.groupBy(key_hash.alias("hot_hash")).agg(
        F.count("*").alias("hot_rows")
    )
    hot_keys = F.broadcast(
        materialize(key_counts.filter(F.col("hot_rows") >= num_rows / HOT_KEYS))
    )
    is_hot = key_hash == F.col("hot_hash")
    hot_rows = rows.join(hot_keys, is_hot)
    hot_lookup = materialize(lookup.join(hot_keys, is_hot))
    if _estimate_size_bytes(hot_lookup) <= MAX_HOT_BYTES:
        hot_joined_df = hot_rows.join(F.broadcast(hot_lookup), on, "left")
    else:
        hot_joined_df = _join_salted(hot_rows, hot_lookup, on, num_rows)
    non_hot_joined_df = rows.join(hot_keys, is_hot, "left_anti").join(
        lookup, on, "left"
    )
    return hot_joined_df.drop(*hot_keys.columns).unionByName(non_hot_joined_df)


def semi_join_dimension(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` exists in `dimension`, using `look_up` to handle key skew."""
    keys = dimension.select(key, F.lit(True).alias("is_known"))
    return look_up(rows, keys, [key]).filter("is_known").drop("is_known")


def semi_join_aggregates(
    aggregates: Sequence[DataFrame], dimension: DataFrame, key: str
) -> list[DataFrame]:
    """Like `semi_join_dimension`, for DataFrames aggregated by `key` and therefore not skewed.

    Spark may push a semi-join below the aggregation. That helps a broadcast join but exposes a
    shuffle join to hot keys, so a large dimension uses an inner join, which is not pushed down.
    """
    keys = dimension.select(key)
    if _estimate_size_bytes(keys) <= MAX_BROADCAST_BYTES:
        return [df.join(F.broadcast(keys), key, "left_semi") for df in aggregates]
    return [df.join(keys.distinct().hint("merge"), key) for df in aggregates]


def bitmap_prefilter(rows: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, plus false positives, without shuffling `rows`.

    Use this to reduce the input to a shuffle. The bitmap is capped at 2**20 words regardless of
    the number of keys; more keys only raise the false positive rate.
    """
    return split_by_bitmap_filter(rows, keys_df, *key)[0]


def split_by_bitmap_filter(
    rows: DataFrame, keys_df: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches (see `bitmap_prefilter`) and definite non-matches."""
    key_hash = _key_hash(rows, key)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask(key_hash)).alias("bits")
    )
    is_set = (word_index == bitmap["word"]) & (
        bit_mask(key_hash).bitwiseAND(bitmap["bits"]) != 0
    )
    broadcast_bitmap = F.broadcast(bitmap)
    return rows.join(broadcast_bitmap, is_set, "left_semi"), rows.join(
        broadcast_bitmap, is_set, "left_anti"
    )


def _join_salted(
    rows: DataFrame, lookup: DataFrame, on: list[str], num_rows: int
) -> DataFrame:
    """Left-join on salted keys, with each key's salt count proportional to `hot_rows / num_rows`."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(
        "hot_rows", F.ceil(F.col("hot_rows") * num_partitions / num_rows)
    )
    salt = 1 + F.pmod(F.xxhash64(F.spark_partition_id(), F.struct("*")), num_salts)
    replicated_lookup = lookup.withColumn(
        "hot_salt", F.explode(F.sequence(F.lit(1), num_salts))
    )
    salted_df = rows.withColumn("hot_salt", salt)
    return salted_df.join(replicated_lookup, [*on, "hot_salt"], "left").drop("hot_salt")


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key columns, cast to their types in `rows` so equal keys match across schemas."""
    return F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in key))


def _estimate_size_bytes(rows: DataFrame) -> int:
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in rows.columns))
    row_bytes = F.octet_length(row_text) + _BYTES_PER_FIELD * len(rows.columns)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
