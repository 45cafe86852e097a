"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. The first four stages filter documents and preserve all input columns,
regardless of their names. Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`,
treats null text as empty, and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm.corpus import deduplicate_by_doc_id, exclude_documents
from wardlight.llm.decontamination import find_benchmark_matches
from wardlight.llm.exact_dedup import find_exact_duplicates
from wardlight.llm.mixing import mixed_documents
from wardlight.llm.near_duplicates import find_near_duplicate_groups
from wardlight.llm.quality import KEEP_THRESHOLD, fit_quality_model
from wardlight.llm.reports import TRAINING_MIX, read_table, training_labels
from wardlight.session import build_session
from wardlight.sources.folders import is_finished, output_folder, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier fitted to the labelled documents. Keep all if none are labelled."""
    docs = deduplicate_by_doc_id(docs)
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= KEEP_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the largest `doc_id` in each group."""
    return exclude_documents(
        deduplicate_by_doc_id(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate group. Texts without words are not grouped."""
    duplicates_df = find_near_duplicate_groups(docs).filter("component_id != doc_id")
    return exclude_documents(deduplicate_by_doc_id(docs), duplicates_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    matches_df = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(deduplicate_by_doc_id(docs), matches_df)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with its `copy_number`. Texts without words are dropped."""
    return mixed_documents(docs, TRAINING_MIX)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result under `output_dir` for the next stage.

    Rerunning with the same `output_dir` resumes after the last completed stage, so new input needs
    a new `output_dir`. It defaults to a new directory under the cluster's shared directory.
    """
    output_dir = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not is_finished(spark, stage_dir):
            store(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "folder", help="has documents, labels and benchmark as <table>.parquet"
    )
    parser.add_argument(
        "output", help="gets a subfolder per stage; the mix is in `mixing`"
    )
    options = parser.parse_args()
    run(build_session(), options.folder, options.output)
