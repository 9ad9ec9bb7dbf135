"""Incrementally maintain token totals by source, language and tokenizer version from batches of changes.

The ledger stores signed entries: +1 records a document's count and -1 retracts an earlier entry. Each batch is
tokenized once and its entries are added to the previous totals, so the corpus never needs a full recount.

A batch writes its entries and totals to its own folder, then commits by renaming a small record to the next sequence
number in the commit log. Readers cannot see the batch until then, and only one concurrent writer can claim each
number. This requires a file system with atomic renames, such as HDFS; on others, use a single writer at a time.

Commits periodically include a snapshot of the active entries and all committed batch ids. Commits before the latest
snapshot are never read again, so the cost of a batch does not grow with the length of the history.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, lit, struct

from siftmill.llm.token_counts import Tokenizer
from siftmill.session import create_local_df
from siftmill.sources import files

log = logging.getLogger(__name__)

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_ENTRY_COLUMNS = ("doc_id", *GROUP_COLUMNS, "n_tokens")
_ENTRIES_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint, sign bigint"
_BATCHES_SCHEMA = "number bigint, batch string"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


def count_document_tokens(
    docs: DataFrame, tokenizers: Sequence[Tokenizer]
) -> DataFrame:
    """Return ``n_tokens`` per document and ``tokenizer`` for input rows of ``(doc_id, source, lang, text)``."""
    counts = (
        struct(lit(tok.version).alias("tokenizer"), tok.count().alias("n_tokens"))
        for tok in tokenizers
    )
    with_counts = docs.select(
        "doc_id", "source", "lang", array(*counts).alias("counts")
    )
    return with_counts.select("doc_id", "source", "lang", inline_outer("counts"))


def _split_at_snapshot(
    commits: Sequence[dict],
) -> tuple[Sequence[dict], Sequence[dict]]:
    """Split recent commits into the snapshot commit, if any, and the commits after it."""
    split_index = 1 if commits and commits[0].get("has_snapshot") else 0
    return commits[:split_index], commits[split_index:]


class TokenLedger:
    """A token count ledger stored in ``folder``. It is empty until the first batch is committed.

    A snapshot is written every ``snapshot_every`` commits. Writers may use different intervals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, snapshot_every: int = 16
    ) -> None:
        if snapshot_every < 1:
            raise ValueError("snapshot_every must be at least 1")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.snapshot_every = snapshot_every

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group, including groups with a null source or language."""
        return self._read("totals", _TOTALS_SCHEMA, self._recent_commits()[-1:])

    def batches(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return [
            row.batch
            for row in self._batch_ids(self._recent_commits()).sort("number").collect()
        ]

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if ``batch_id`` was already committed.

        ``counts`` has the columns returned by ``count_document_tokens``. Each row upserts the count, source and
        language for its document and tokenizer. ``deleted`` lists the ``doc_id`` values to delete across all
        tokenizers; unknown ids are ignored. Deletes are applied first, so a document in both inputs is kept.

        Duplicate rows for a document and tokenizer resolve to the highest token count, with ties broken by the
        greatest source and language. Rows with a null id are all inserted, but cannot be updated or deleted. A null
        count is treated as 0.
        """
        commits = self._recent_commits()
        if not self._batch_ids(commits).filter(col("batch") == batch_id).isEmpty():
            log.info("batch %s is already in %s", batch_id, self.folder)
            return False
        number = commits[-1]["number"] + 1 if commits else 0
        record = {
            "number": number,
            "batch": batch_id,
            "folder": f"batches/{uuid.uuid4().hex}",
        }
        folder = f"{self.folder}/{record['folder']}"

        self._bookings(counts).write.parquet(f"{folder}/entries")
        if commits:
            retractions = self._retractions(
                commits, self._read("entries", _ENTRIES_SCHEMA, [record]), deleted
            )
            retractions.write.parquet(f"{folder}/entries", mode="append")
        delta_columns = [
            col("sign").alias("n_docs"),
            (col("sign") * col("n_tokens")).alias("n_tokens"),
        ]
        deltas = self._read("entries", _ENTRIES_SCHEMA, [record]).select(
            *GROUP_COLUMNS, *delta_columns
        )
        grouped = (
            self._read("totals", _TOTALS_SCHEMA, commits[-1:])
            .union(deltas)
            .groupBy(*GROUP_COLUMNS)
        )
        totals = grouped.agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
        totals.filter("n_docs > 0").write.parquet(f"{folder}/totals")

        if len(commits) >= self.snapshot_every:
            self._write_snapshot([*commits, record], folder)
            record["has_snapshot"] = True
        files.write_json(self.spark, f"{folder}/commit.json", record)
        if files.claim(self.spark, f"{folder}/commit.json", self._place(number)):
            return True
        # A concurrent writer committed first, so retry the batch on top of its commit.
        return self.commit(batch_id, counts, deleted)

    def _bookings(self, counts: DataFrame | None) -> DataFrame:
        empty_df = create_local_df(self.spark, [], _ENTRIES_SCHEMA)
        if counts is None:
            return empty_df
        entries = (
            counts.select(*_ENTRY_COLUMNS, lit(1).alias("sign"))
            .to(empty_df.schema)
            .fillna(0, ["n_tokens"])
        )
        max_entry = F.max(struct("n_tokens", "source", "lang", "sign")).alias("winner")
        deduplicated = (
            entries.dropna(subset="doc_id")
            .groupBy("doc_id", "tokenizer")
            .agg(max_entry)
        )
        return entries.filter("doc_id IS NULL").unionByName(
            deduplicated.select("doc_id", "tokenizer", "winner.*")
        )

    def _retractions(
        self, commits: Sequence[dict], upserts: DataFrame, deleted: DataFrame | None
    ) -> DataFrame:
        """Return retractions for the active entries that a batch updates or deletes."""
        deleted_ids = (
            (upserts.limit(0) if deleted is None else deleted)
            .select("doc_id")
            .distinct()
        )
        # Filter by id range so Parquet statistics can skip all earlier entries when a batch has only new, higher ids.
        min_id, max_id = (
            upserts.select("doc_id")
            .union(deleted_ids)
            .agg(F.min("doc_id"), F.max("doc_id"))
            .first()
        )
        history = self._history(commits).filter(col("doc_id").between(min_id, max_id))
        superseded = history.join(upserts, ["doc_id", "tokenizer"], "semi").join(
            deleted_ids, "doc_id", "anti"
        )
        grouped = superseded.unionByName(
            history.join(deleted_ids, "doc_id", "semi")
        ).groupBy(*_ENTRY_COLUMNS)
        return grouped.agg((-F.sum("sign")).alias("sign")).filter("sign != 0")

    def _write_snapshot(self, commits: Sequence[dict], folder: str) -> None:
        """Compact the history into a snapshot, sorted by ``doc_id`` so that updates can skip most of its files."""
        active = (
            self._history(commits)
            .groupBy(*_ENTRY_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        active.sort("doc_id").write.parquet(f"{folder}/standing")
        self._batch_ids(commits).coalesce(1).write.parquet(f"{folder}/batch_ids")

    def _history(self, commits: Sequence[dict]) -> DataFrame:
        """Return the snapshot and all later entries, which together net out to the active entries."""
        snapshot, later = _split_at_snapshot(commits)
        return self._read("standing", _ENTRIES_SCHEMA, snapshot).union(
            self._read("entries", _ENTRIES_SCHEMA, later)
        )

    def _batch_ids(self, commits: Sequence[dict]) -> DataFrame:
        snapshot, later = _split_at_snapshot(commits)
        later_ids = create_local_df(
            self.spark,
            [(commit["number"], commit["batch"]) for commit in later],
            _BATCHES_SCHEMA,
        )
        return self._read("batch_ids", _BATCHES_SCHEMA, snapshot).union(later_ids)

    def _place(self, number: int) -> str:
        return f"{self.folder}/commits/{number:012}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search. Commit numbers are contiguous, so no directory listing is needed."""
        end = 1
        while files.exists(self.spark, self._place(end)):
            end *= 2
        return bisect_left(
            range(end),
            True,
            key=lambda number: not files.exists(self.spark, self._place(number)),
        )

    def _recent_commits(self) -> list[dict]:
        """Return the commit records from the latest snapshot onward, or all records if there is no snapshot."""
        commits = []
        for number in reversed(range(self._count_commits())):
            commits.append(
                files.read_json(self.spark, self._place(number)) | {"number": number}
            )
            if commits[-1].get("has_snapshot"):
                break
        return commits[::-1]

    def _read(self, dataset: str, schema: str, commits: Sequence[dict]) -> DataFrame:
        paths = [f"{self.folder}/{commit['folder']}/{dataset}" for commit in commits]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )
