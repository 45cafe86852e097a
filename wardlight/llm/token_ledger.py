"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

A batch writes a row with sign +1 for each new count, and a row with sign -1 for each count that it
deletes or replaces. These deltas are added to the previous totals, so unchanged documents are never
re-tokenized or re-aggregated. A batch is committed once its totals are written. Commits are atomic
and idempotent: a failed batch affects no results, and a replayed batch is skipped.
"""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.llm.corpus import text_or_empty, deduplicate_by_doc_id
from wardlight.llm.tokenizer_files import Tokenizer
from wardlight.operators.joins import broadcast_if_small
from wardlight.sources.folders import finished_subfolders, materialize, store
from wardlight.sources.literals import literal_rows

BATCHES_PER_SNAPSHOT = 24

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_COUNT_COLUMNS = ["doc_id", *_GROUP_COLUMNS, "digest", "n_tokens"]
_GROUP_SCHEMA = "source string, lang string, tokenizer string"
_DELTAS_SCHEMA = (
    f"doc_id long, {_GROUP_SCHEMA}, digest binary, n_tokens long, sign long"
)
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, n_documents long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer`, text `digest` and `n_tokens` per document.

    Null or empty text counts as a document with zero tokens. Rows are deduplicated with
    `deduplicate_by_doc_id`, other columns are ignored, and empty input gives an empty result.
    """
    return _counted(_prepare_documents(docs, tokenizer), tokenizer)


class TokenLedger:
    """Token count deltas and totals stored under `folder`. Supports one writer at a time.

    A null source or language forms its own group, and groups without documents are omitted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` by `source`, `lang` and `tokenizer`."""
        return self._read(
            _TOTALS_SCHEMA, [f"totals/{name}" for name in self._finished("totals")[-1:]]
        )

    def counts(self) -> DataFrame:
        """Return the current per-document counts, with the same schema as `count_tokens`."""
        return _net_deltas(self._journal()).drop("sign")

    def has_committed(self, batch_id: str | int) -> bool:
        return any(
            name.partition("-")[2] == _encode_batch_name(batch_id)
            for name in self._finished("totals")
        )

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if `batch_id` is already committed.

        Counts for each `doc_id` in `deleted` are removed for all tokenizers; unknown ids are
        ignored. Then `counts` is upserted by document and tokenizer. If several rows share a key,
        the one with the most tokens is kept.
        """
        if self.has_committed(batch_id):
            return False
        empty_df = self._read(_DELTAS_SCHEMA, [])
        counts = _deduplicate_counts(empty_df if counts is None else counts).withColumn(
            "sign", F.lit(1)
        )
        counts = materialize(counts.to(empty_df.schema))
        delete_keys = (empty_df if deleted is None else deleted).select(
            "doc_id", F.lit(None)
        )
        upsert_keys = counts.select(
            F.col("doc_id").alias("id"), F.col("tokenizer").alias("version")
        )
        affected_keys = materialize(upsert_keys.union(delete_keys))
        join_condition = F.expr(
            "doc_id = id AND (tokenizer = version OR version IS NULL)"
        )
        retracted = self._journal().join(
            broadcast_if_small(affected_keys), join_condition, "left_semi"
        )
        deltas = _net_deltas(
            retracted.withColumn("sign", -F.col("sign")).unionByName(counts)
        )

        commit_number = len(self._finished("totals")) + 1
        commit_name = f"{commit_number:09d}-{_encode_batch_name(batch_id)}"
        changes = store(deltas, f"{self.folder}/deltas/{commit_name}").select(
            *_GROUP_COLUMNS,
            F.col("sign").alias("n_documents"),
            F.expr("sign * n_tokens").alias("n_tokens"),
        )
        sums = [F.sum(column).alias(column) for column in ("n_documents", "n_tokens")]
        totals = self.totals().unionByName(changes).groupBy(*_GROUP_COLUMNS).agg(*sums)
        store(totals.filter("n_documents != 0"), f"{self.folder}/totals/{commit_name}")
        if commit_number % BATCHES_PER_SNAPSHOT == 0:
            store(
                _net_deltas(self._journal()), f"{self.folder}/snapshots/{commit_name}"
            )
        return True

    def synchronize(
        self, batch_id: str | int, docs: DataFrame, tokenizer: Tokenizer
    ) -> bool:
        """Commit the changes needed to reconcile the ledger with `docs`, the full current corpus.

        Only new and changed documents are tokenized. Counts for other tokenizers are unchanged
        until those tokenizers are synchronized, unless the document was deleted.
        """
        if self.has_committed(batch_id):
            return False
        prepared_docs = _prepare_documents(docs, tokenizer)
        if not self._finished("totals"):
            return self.commit(batch_id, _counted(prepared_docs, tokenizer))
        existing = self.counts()
        incoming = materialize(prepared_docs.drop("text"))
        changed_ids = materialize(
            incoming.subtract(existing.select(*incoming.columns)).select("doc_id")
        )
        changed_docs = prepared_docs.join(
            broadcast_if_small(changed_ids), "doc_id", "left_semi"
        )
        deleted_ids = existing.select("doc_id").join(incoming, "doc_id", "left_anti")
        return self.commit(batch_id, _counted(changed_docs, tokenizer), deleted_ids)

    def _journal(self) -> DataFrame:
        """Read the latest snapshot of the counts and all deltas committed after it."""
        snapshot = self._finished("snapshots")[-1:]
        later_commits = [name for name in self._finished("totals") if [name] > snapshot]
        folders = [f"snapshots/{name}" for name in snapshot] + [
            f"deltas/{name}" for name in later_commits
        ]
        return self._read(_DELTAS_SCHEMA, folders)

    def _finished(self, table: str) -> list[str]:
        return sorted(finished_subfolders(self.spark, f"{self.folder}/{table}"))

    def _read(self, columns: str, folders: list[str]) -> DataFrame:
        if not folders:
            return literal_rows(self.spark, [], StructType.fromDDL(columns)).limit(0)
        return self.spark.read.schema(columns).parquet(
            *(f"{self.folder}/{f}" for f in folders)
        )


def _prepare_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return deduplicate_by_doc_id(
        docs.select("doc_id", "source", "lang", "text")
    ).withColumns(
        {
            "tokenizer": F.lit(tokenizer.version),
            "digest": F.unhex(F.md5(text_or_empty())),
        }
    )


def _counted(prepared_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return prepared_docs.withColumn("n_tokens", tokenizer.count("text")).select(
        *_COUNT_COLUMNS
    )


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    payload = F.struct(
        F.zeroifnull("n_tokens").alias("n_tokens"), "digest", "source", "lang"
    )
    return (
        counts.dropna(subset=["doc_id", "tokenizer"])
        .groupBy("doc_id", "tokenizer")
        .agg(F.max(payload).alias("rest"))
        .select("doc_id", "tokenizer", "rest.*")
    )


def _net_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the signs of otherwise identical rows and drop those that net to zero."""
    return (
        deltas.groupBy(*_COUNT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _encode_batch_name(batch_id: str | int) -> str:
    """Encode a batch id using only characters that are safe in paths on any file system."""
    return quote(str(batch_id), safe="").replace("%", "+")
