"""Mix sources to target weights using Pareto order sampling (Rosén 1997) in Spark expressions.

Each source's target word count is filled first with whole copies of the source, and the remainder
is sampled. The sample has a fixed document count, so it is stratified by length to reach the right
word count. Within a stratum, inclusion probability is proportional to document size, and is
flattened where it could exceed 1.
Documents are ranked by random odds divided by inclusion odds, and the lowest ranks are selected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.llm.corpus import WORD_PATTERN, text_or_empty, deduplicate_by_doc_id
from wardlight.operators.joins import broadcast_if_small, join_null_safe, look_up
from wardlight.operators.ranking import row_numbers, running_totals
from wardlight.sources.folders import materialize
from wardlight.sources.literals import literal_rows

_STRATA_PER_DOUBLING = 4
_SIZE_SPREAD = 2 ** (1 / _STRATA_PER_DOUBLING) - 1
_CERTAINTY_EPSILON = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting `budget` times the corpus word count across sources by weight.

    `weights` is either a mapping by source name, where missing sources get weight 0, or a sequence
    assigned round-robin to the sources in code-point order, nulls last. Each source is capped at
    `max_copies` times its word count, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a budget from 0 up, and at least one copy"
            )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per document with `doc_id`, `size` (in words), `source_size`, the source's
    `target`, `taken` (words contributed), `source` and `copies`. Sampling depends only on ids,
    sizes and the seed, and rank ties go to the smaller id.

    A null source is treated as a separate source. Null or blank text has size 0 and gets no copies.
    Input goes through `deduplicate_by_doc_id`, extra columns are ignored, and empty input returns
    no rows.
    """
    stratified = materialize(
        _with_size_strata(deduplicate_by_doc_id(docs)).drop("document")
    )
    return _with_copies(
        stratified, _build_sampling_plan(stratified, config), config.seed
    ).select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        *("source", "copies"),
    )


def mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document copy selected by `mix_sources`, with all input columns.

    Adds a 1-based `copy_number`, overwriting any column of that name. Text is never shuffled.
    """
    stratified = _with_size_strata(
        deduplicate_by_doc_id(docs).withColumn("copy_number", F.lit(1))
    )
    plan = _build_sampling_plan(materialize(stratified.drop("document")), config)
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return (
        _with_copies(stratified, plan, config.seed)
        .select("document", F.posexplode(copies))
        .select(
            F.col("document")
            .withField("copy_number", F.col("pos") + 1)
            .alias("document")
        )
        .select("document.*")
    )


def _with_size_strata(docs: DataFrame) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    band = F.coalesce(F.floor(_STRATA_PER_DOUBLING * F.log2("size")), F.lit(-1))
    return (
        docs.select(
            "doc_id", "source", size.alias("size"), F.struct("*").alias("document")
        )
        .withColumn("band", band)
        .withColumn("stratum", F.concat_ws(":", "band", "source"))
    )


def _build_sampling_plan(stratified: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the per-stratum parameters needed to evaluate each document on its own."""
    stratum = F.struct("band", "stratum", "documents", "words", "surplus_words")
    # Extra words that size-biased sampling adds, scaled to a sampling fraction of 1.
    surplus_words = F.zeroifnull(
        F.try_divide(F.count("*") * F.var_pop("size"), F.avg("size"))
    )
    sources = materialize(
        stratified.groupBy("source", "band", "stratum")
        .agg(
            F.count("*").alias("documents"),
            F.sum("size").alias("words"),
            F.round(surplus_words, 3).alias("surplus_words"),
        )
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.sort_array(F.collect_list(stratum), asc=False).alias("strata"),
        )
    )
    strata = materialize(
        _allocate_samples(_with_targets(_with_weights(sources, config.weights), config))
    )
    return materialize(
        strata.join(
            _find_sample_cutoffs(stratified, strata, config.seed), "stratum", "left"
        )
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        schema = StructType.fromDDL("source string, weight double")
        weights_df = literal_rows(sources.sparkSession, weights.items(), schema)
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    cycle = F.lit([float(weight) for weight in weights])
    numbered = row_numbers(sources, "number", [F.col("source").asc_nulls_last()])
    return materialize(
        numbered.withColumn("weight", cycle[(F.col("number") - 1) % len(weights)])
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count using weighted water-filling.

    Sources reach their caps in order of cap / weight. Assuming the first k are capped
    underestimates the words per unit weight for every k but the correct one, so the fill level is
    the maximum over k.
    """
    cap = F.col("source_size") * config.max_copies
    weight = F.col("weight")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = running_totals(
        sources.filter(weight > 0).drop("strata"),
        {"caps": cap, "weights": weight},
        [cap / weight, F.col("source")],
    )
    remaining_words = config.budget * (total_words or 0) - (F.col("caps") - cap)
    remaining_weight = F.greatest(
        (total_weight or 0) - (F.col("weights") - weight), weight
    )
    fill_level = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(cap.cast("double"), fill_level * weight)
    )


def _allocate_samples(sources: DataFrame) -> DataFrame:
    """Compute each stratum's `whole_copies` and the `sample_size` that fills the remaining target.

    Strata are processed longest documents first, and rounding error carries over to the rest.
    """

    def allocate_stratum(state: Column, stratum: Column) -> Column:
        words = stratum["words"]
        surplus = stratum["surplus_words"]
        target_words = words * F.try_divide(state["wanted"], state["available"])
        fraction = F.greatest(
            F.try_divide(target_words, words + surplus),
            F.try_divide(
                target_words - surplus / _SIZE_SPREAD, words - surplus / _SIZE_SPREAD
            ),
            F.lit(0.0),
        )
        sample_size = F.round(F.least(fraction, F.lit(1.0)) * stratum["documents"])
        actual_fraction = sample_size / stratum["documents"]
        return make_state(
            state["wanted"]
            - actual_fraction * words
            - _inclusion_slope(actual_fraction) * surplus,
            state["available"] - stratum["words"],
            F.concat(state["sizes"], F.array(sample_size.cast("long"))),
        )

    def make_state(needed: Column, available: Column, sizes: Column) -> Column:
        return F.struct(
            needed.alias("wanted"), available.alias("available"), sizes.alias("sizes")
        )

    source_size = F.col("source_size")
    whole_copies = F.zeroifnull(F.floor(F.try_divide("target", source_size)))
    remainder = F.col("target") - whole_copies * source_size
    initial_state = make_state(remainder, source_size, F.array().cast("array<long>"))
    sizes = F.aggregate("strata", initial_state, allocate_stratum)["sizes"]
    strata = F.zip_with(
        "strata", sizes, lambda stratum, n: stratum.withField("sample_size", n)
    )
    return sources.select(
        "source_size", "target", whole_copies.alias("whole_copies"), F.inline(strata)
    ).drop("band")


def _inclusion_slope(fraction: Column) -> Column:
    """Return the slope of inclusion probability against relative size at a sampling `fraction`."""
    return F.least(fraction, (1 - fraction) / _SIZE_SPREAD)


def _sampling_key(seed: int) -> Column:
    """Build the sort key: log(random odds / inclusion odds), with `doc_id` as the tiebreaker."""

    def log_odds(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    id_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    uniform = (F.shiftrightunsigned(id_hash, 12) + 0.5) / 2.0**52
    fraction = F.col("sample_size") / F.col("documents")
    relative_size = F.try_divide(F.col("size") * F.col("documents"), "words")
    inclusion_prob = fraction + _inclusion_slope(fraction) * (relative_size - 1)
    rank = log_odds(uniform) - log_odds(
        F.least(inclusion_prob, F.lit(1 - _CERTAINTY_EPSILON))
    )
    return F.struct(rank.alias("rank"), "doc_id")


def _find_sample_cutoffs(
    stratified: DataFrame, strata: DataFrame, seed: int
) -> DataFrame:
    """Find the largest selected sampling key (`last_ticket`) in each sampled stratum.

    To avoid sorting a whole stratum, a histogram of ranks locates the bucket containing the cutoff,
    and only that bucket is sorted. Any unit interval holds at most a quarter of all ranks, so a
    bucket holds at most about sqrt(n) of the n keys.
    """
    bucket = F.floor(F.col("ticket.rank") * F.sqrt("documents") / 4)
    keyed_docs = (
        look_up(stratified, strata, ["stratum"])
        .filter("sample_size > 0")
        .withColumn("ticket", _sampling_key(seed))
        .select("stratum", "sample_size", "ticket", bucket.alias("bucket"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bucket")
    )
    cutoff_buckets = (
        keyed_docs.groupBy("stratum", "sample_size", "bucket")
        .count()
        .withColumn("surplus", cumulative_count - F.col("sample_size"))
        .filter(F.col("surplus").between(0, F.col("count") - 1))
        .select("stratum", "bucket", "surplus")
    )
    descending_window = Window.partitionBy("stratum", "bucket").orderBy(
        F.desc("ticket")
    )
    return (
        keyed_docs.join(
            broadcast_if_small(materialize(cutoff_buckets)), ["stratum", "bucket"]
        )
        .withColumn("after_it", F.row_number().over(descending_window) - 1)
        .filter("after_it = surplus")
        .select("stratum", F.col("ticket").alias("last_ticket"))
    )


def _with_copies(stratified: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    is_sampled = F.coalesce(_sampling_key(seed) <= F.col("last_ticket"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("long")
    ).otherwise(0)
    return look_up(stratified, plan, ["stratum"]).withColumn("copies", copies)
