"""Run each operator with production settings on a folder with one `<table>.parquet` per table.

Reports contain counts and digests instead of full text, so they are small enough to retain for
every run and to compare across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.chats import format_chats
from wardlight.llm.decontamination import contamination_report
from wardlight.llm.exact_dedup import find_exact_duplicates
from wardlight.llm.mixing import MixConfig, mix_sources
from wardlight.llm.near_duplicates import find_near_duplicate_groups
from wardlight.llm.personal_data import PATTERN_RULES, find_personal_data, train_tagger
from wardlight.llm.quality import KEEP_THRESHOLD, fit_quality_model
from wardlight.llm.repeats import remove_repeats
from wardlight.llm.secret_scan import CORE_RULES, scan_for_secrets
from wardlight.llm.spans import Rule, as_text, filter_by_kind
from wardlight.llm.token_ledger import TokenLedger
from wardlight.llm.tokenizer_files import DEFAULT_FILE, Tokenizer
from wardlight.sources.folders import output_folder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set of documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document consists of repeated passages of at least 200 bytes."""
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard threshold 0.75, five-word shingles)."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report credential spans per document. The counts and digest cover only the core rules."""
    findings = scan_for_secrets(read_table(spark, folder, "documents"))
    core_spans = filter_by_kind(F.col("spans"), *(rule.kind for rule in CORE_RULES))
    return _span_summary(findings, core_spans, CORE_RULES)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text and report the repairs to its role sequence."""
    return format_chats(read_table(spark, folder, "conversations"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return mix_sources(read_table(spark, folder, "documents"), TRAINING_MIX)


def token_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch: str = "first-load",
    vocabulary: str = DEFAULT_FILE,
    vocabulary_folder: str | None = None,
) -> DataFrame:
    """Synchronize the token ledger under `output` with the documents and return its totals.

    Use a new `batch` name whenever documents have been added, updated or deleted.
    """
    ledger = TokenLedger(spark, f"{output_folder(spark, output)}/token_ledger")
    tokenizer = Tokenizer.load(vocabulary, vocabulary_folder)
    ledger.synchronize(batch, read_table(spark, folder, "documents"), tokenizer)
    return ledger.totals()


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's probability of high quality and whether it meets `KEEP_THRESHOLD`."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, training_labels(spark, folder))
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int"))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case, and the copy to keep."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    benchmark = read_table(spark, folder, "benchmark")
    return contamination_report(read_table(spark, folder, "documents"), benchmark)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII spans per document. The counts and digest cover only the pattern rules."""
    docs = read_table(spark, folder, "documents")
    findings = find_personal_data(docs, train_tagger(docs))
    return _span_summary(findings, F.col("pattern_spans"), PATTERN_RULES)


def _span_summary(
    findings: DataFrame, base_spans: Column, rules: Sequence[Rule]
) -> DataFrame:
    counts = (
        F.size(filter_by_kind(base_spans, r.kind)).cast("long").alias(f"n_{r.kind}")
        for r in rules
    )
    digest = F.sha2(as_text(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, digest, as_text(F.col("spans")).alias("spans")
    )
