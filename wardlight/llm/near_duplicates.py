"""Exact Jaccard similarity self-join of documents represented as sets of word shingles.

The join uses prefix filtering. Shingles are sorted by ascending frequency across distinct texts, so
similar sets must share a shingle within a short prefix. Documents with a unique prefix are pruned.

The rest are blocked by prefix shingle. A shingle's leader is the smallest set with that shingle in
its prefix. Shingles with the same leader form one group, so two near duplicates are compared once
rather than once per shingle. A pair is verified only in the group of its first common shingle.
Large groups are split into chunks, and each task joins one tile (a pair of chunks).
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import Ragged
from wardlight.llm.components import connected_components
from wardlight.llm.corpus import document_bytes, sum_column, exclude_documents
from wardlight.llm.fingerprints import shingle_hashes, word_hashes, word_offsets
from wardlight.llm.scratch import ScratchDirectory
from wardlight.llm.set_join import LINKS_SCHEMA, join_tile
from wardlight.llm.shared_keys import KEYS_PER_TASK, find_shared_keys
from wardlight.operators.joins import look_up
from wardlight.sources.folders import materialize

_BYTES_PER_WORD = 6
_TOKENS_PER_SET = 2048
_RARITY_STEPS_PER_DOUBLING = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match when their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `threshold`. The other two fields control task size and do not affect the result.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words produces a single shingle. Null or blank text has no shingles and never matches. Shingles
    are compared by fingerprint, with a collision probability of 2**-56 per pair.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    sets_per_chunk: int = 256
    keys_per_task: int = KEYS_PER_TASK

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with `doc_id`, `n_shingles` and `component_id` (the smallest id in
    the component).

    Redundant edges are skipped. A group's chunks are first compared along a tree, which connects a
    cluster of near duplicates at linear cost. Then only the sets outside the group's largest
    component are compared with all the others.

    Input is handled as in `deduplicate_by_doc_id`, extra columns are ignored, and empty input
    returns no rows. See `SimilarityConfig` for null, empty and short texts.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        join = _SimilaritySelfJoin(docs, config, scratch)
        roots = connected_components(
            scratch.store(join.links(join.along_a_tree())), scratch
        )
        if not join.members.filter("n_chunks > 2").isEmpty():
            new_edges = scratch.store(join.links(join.outsiders_with_all(roots)))
            if not new_edges.isEmpty():
                roots = connected_components(
                    roots.union(new_edges.select(*roots.columns)), scratch
                )
        per_text = join.sets.join(roots, "doc_id", "left").select(
            F.col("doc_id").alias("text_id"),
            F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.coalesce("other_id", "doc_id")).alias("root"),
        )
        per_document = look_up(join.copies, scratch.store(per_text), ["text_id"])
        component = F.coalesce("root", "doc_id").alias("component_id")
        return materialize(per_document.select("doc_id", "n_shingles", component))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from `doc_id` to `text_id`.

    Each text is identified by the smallest id among its exact duplicates. Pairs have
    `doc_id` < `other_id`, with shingle intersection size `n_common` and union size `n_either`.
    A cluster of n near duplicates produces n²/2 pairs, so prefer `find_near_duplicate_groups`,
    which handles input the same way.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        join = _SimilaritySelfJoin(docs, config, scratch)
        pairs = join.links(join.all_with_all(), spanning=False)
        return materialize(pairs), materialize(join.copies)


class _SimilaritySelfJoin:
    """Materialized intermediate results and chunk pairing strategies shared by both joins.

    Each strategy assigns every group member a `chunk` and the chunks to compare with (`partners`).
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, scratch: ScratchDirectory
    ) -> None:
        self.similarity, self.scratch = config, scratch
        texts = document_bytes(docs)
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        digests = scratch.store(
            texts.select("doc_id", digest, F.length("text").alias("n_bytes"))
        )
        duplicates = digests.groupBy("digest").agg(
            F.min("doc_id").alias("text_id"), _row_count()
        )
        duplicates = scratch.store(duplicates.filter("n > 1").drop("n"))
        self.copies = look_up(digests, duplicates, ["digest"]).select(
            "doc_id", F.coalesce("text_id", "doc_id").alias("text_id")
        )
        distinct = exclude_documents(
            texts, scratch.store(self.copies.filter("doc_id != text_id"))
        )
        estimated_words = sum_column(digests, F.col("n_bytes")) // _BYTES_PER_WORD
        self.sets = scratch.store(self._ordered_sets(distinct, estimated_words))
        self.members = self._members()

    def links(self, assignments: DataFrame, spanning: bool = True) -> DataFrame:
        """Find similar pairs by joining each tile defined by the chunk `assignments`.

        A member with a null `chunk` is replicated to all of its partner chunks.
        """
        threshold = self.similarity.fraction
        chunk = F.coalesce("chunk", "partner")
        partner = F.col("partner")
        return (
            assignments.join(self.sets.filter(F.col("tokens").isNotNull()), "doc_id")
            .withColumn("partner", F.explode("partners"))
            .select(
                F.least(chunk, partner).alias("low"),
                F.greatest(chunk, partner).alias("high"),
                (chunk > partner).cast("int").alias("side"),
                *("group", "doc_id", "size", "tokens", "led", "former_chunk"),
            )
            .groupBy("group", "low", "high")
            .applyInArrow(
                lambda tile: join_tile(tile, threshold, spanning), LINKS_SCHEMA
            )
        )

    def all_with_all(self) -> DataFrame:
        return self.members.withColumn("partners", F.sequence(F.lit(1), "n_chunks"))

    def along_a_tree(self) -> DataFrame:
        """Pair each chunk c with itself and with its binary tree parent, c // 2.

        The leader is compared with every member, because it is the most likely match for sets that
        share little more than a template.
        """
        chunk = F.col("chunk")
        n_chunks = F.col("n_chunks")
        is_leader = F.col("leads")
        adjacent_chunks = F.array(
            F.shiftright(chunk, 1), chunk, 2 * chunk, 2 * chunk + 1
        )
        partners = F.when(is_leader, F.sequence(F.lit(1), n_chunks)).otherwise(
            F.filter(adjacent_chunks, lambda chunk_id: chunk_id.between(1, n_chunks))
        )
        return self.members.withColumns(
            {"partners": partners, "chunk": F.when(~is_leader, chunk)}
        )

    def outsiders_with_all(self, roots: DataFrame) -> DataFrame:
        """Pair the sets outside each group's largest component with all other non-leader members.

        After the tree pass, any edge still needed must involve one of these sets.
        """
        members = self.members.filter("n_chunks > 2 AND NOT leads").join(
            roots, "doc_id", "left"
        )
        members = self.scratch.store(
            members.withColumn("root", F.coalesce("other_id", "doc_id"))
        )
        largest_component = F.max(F.struct("load", "root"))
        groups = (
            members.groupBy("group", "root")
            .agg(F.sum("load").alias("load"))
            .groupBy("group")
            .agg(
                largest_component["root"].alias("main_root"),
                self._chunks_for(largest_component["load"]).alias("inner"),
                self._chunks_for(F.sum("load") - largest_component["load"]).alias(
                    "outer"
                ),
            )
        )
        inner = F.col("inner")
        outer = F.col("outer")
        in_largest = F.expr("root = main_root")
        chunk_columns = {
            "former_chunk": F.col("chunk"),
            "chunk": F.when(in_largest, outer + _hashed_chunk(inner)).otherwise(
                _hashed_chunk(outer)
            ),
            "partners": F.sequence(
                F.lit(1), F.when(in_largest, outer).otherwise(outer + inner)
            ),
        }
        members = look_up(members, self.scratch.store(groups), ["group"])
        return members.filter(outer > 0).withColumns(chunk_columns)

    def _ordered_sets(self, texts: DataFrame, estimated_words: int) -> DataFrame:
        """Compute each text's shingle count (`size`) and its sorted shared shingles (`tokens`).

        `tokens` is null if the text shares too few shingles to match another. A token is a shingle
        fingerprint prefixed with a high byte that increases with the shingle's frequency.
        """
        width = self.similarity.shingle_words

        def extract_shingles(column: pa.Array) -> Ragged:
            lowered = Ragged.of_bytes(
                pc.ascii_lower(column.cast(pa.string(), safe=False))
            )
            return shingle_hashes(
                word_hashes(lowered, *word_offsets(lowered)), width
            ).tallied()[0]

        def encode_token(key: Column, count: Column) -> Column:
            frequency_bucket = F.floor(_RARITY_STEPS_PER_DOUBLING * F.log2(count))
            return F.shiftleft(frequency_bucket, 56).bitwiseOR(
                F.shiftrightunsigned(key, 8)
            )

        renamed = texts.withColumnRenamed("doc_id", "text_id")
        tokens = F.sort_array(F.zip_with("keys", "counts", encode_token))
        return find_shared_keys(
            renamed, extract_shingles, estimated_words, self.similarity.keys_per_task
        ).select(
            F.col("text_id").alias("doc_id"),
            F.col("n_keys").alias("size"),
            F.when(F.size("keys") >= self._least_overlap("n_keys"), tokens).alias(
                "tokens"
            ),
        )

    def _members(self) -> DataFrame:
        """Return one row per `group` and set, with the set's `chunk` and the positions in its
        prefix that belong to the group (`led`)."""
        n_tokens = F.size("tokens")
        prefix = F.slice(
            "tokens", 1, (n_tokens - self._least_overlap("size") + 1).cast("int")
        )
        rank = F.shiftleft("size", 32).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
        )
        postings = self.scratch.store(
            self.sets.filter(F.col("tokens").isNotNull()).select(
                *("doc_id", "size", rank.alias("rank"), n_tokens.alias("n_tokens")),
                F.posexplode(prefix).alias("place", "token"),
            )
        )
        leaders = postings.groupBy("token").agg(
            F.min("rank").alias("group"), _row_count()
        )
        leaders = self.scratch.store(leaders.filter("n > 1").drop("n"))

        # Apply the positional filter against the leader; any other match would need more overlap.
        overlap_ratio = self.similarity.fraction / (1 + self.similarity.fraction)
        tokens_left = (F.col("n_tokens") - F.col("place")).cast("long")
        size_sum = F.col("size") + F.shiftright("group", 32)
        members = self.scratch.store(
            look_up(postings, leaders, ["token"])
            .filter(
                tokens_left * overlap_ratio.denominator
                >= size_sum * overlap_ratio.numerator
            )
            .groupBy(
                *("group", "doc_id", F.expr("rank = `group`").alias("leads")),
                F.greatest("n_tokens", F.lit(_TOKENS_PER_SET)).alias("load"),
            )
            .agg(F.collect_list("place").alias("led"))
        )
        n_chunks = self._chunks_for(F.sum("load")).alias("n_chunks")
        groups = (
            members.groupBy("group")
            .agg(n_chunks, _row_count())
            .filter("n > 1")
            .drop("n")
        )
        return (
            look_up(members, self.scratch.store(groups), ["group"])
            .filter(F.col("n_chunks").isNotNull())
            .withColumns(
                {"chunk": _hashed_chunk(F.col("n_chunks")), "former_chunk": F.lit(0)}
            )
        )

    def _least_overlap(self, size_col: str) -> Column:
        numerator, denominator = self.similarity.fraction.as_integer_ratio()
        return F.expr(
            f"({size_col} * {numerator} + {denominator - 1}) div {denominator}"
        )

    def _chunks_for(self, load: Column) -> Column:
        return F.ceil(load / (self.similarity.sets_per_chunk * _TOKENS_PER_SET))


def _hashed_chunk(n_chunks: Column) -> Column:
    return 1 + F.pmod(F.xxhash64("doc_id", "group"), n_chunks)


def _row_count() -> Column:
    return F.count("*").alias("n")
