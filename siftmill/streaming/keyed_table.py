"""A merge-on-read Parquet table for streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, pmod, struct, when, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from siftmill.session import create_local_df
from siftmill.sources import files
from siftmill.sources.outputs import JobOutput

_BEFORE_FIRST_BATCH = -1
# Sentinel bucket id for the changes in a snapshot that have not been compacted into their bucket yet.
_PENDING = -1


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key: the greatest by ``precedence``, with ties broken by the latest batch.

    Each batch writes only its own rows, to a folder named after its id, so write cost is independent of table size
    and replays are idempotent. Snapshot rows are hash-partitioned by key into ``buckets`` buckets, and changes are
    merged on read. Every ``compact_every`` batches, compaction rewrites the buckets whose change count reaches
    ``compact_share`` of their row count, and carries the remaining changes forward. Cleanup of superseded folders is
    left to the storage retention policy.
    """

    output: JobOutput
    name: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    compact_every: int = 100
    compact_share: float = 0.1
    buckets: int = 16

    def start_from(self, df: DataFrame) -> None:
        """Write ``df``, which must be unique by key, as the initial snapshot unless a snapshot already exists."""
        if not self._batches("snapshot", _BEFORE_FIRST_BATCH):
            self._write_snapshot(
                _BEFORE_FIRST_BATCH,
                self._bucketed(self._stamped(df, _BEFORE_FIRST_BATCH)),
            )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch of inserts and updates. Can be passed directly to ``foreachBatch``."""
        self.output.table(
            f"{self.name}/changes/{batch_id}", self._stamped(changes, batch_id)
        )
        if (batch_id + 1) % self.compact_every == 0 and not self._batches(
            "snapshot", batch_id
        ):
            self._compact(batch_id)

    def read(self) -> DataFrame:
        """Return the current rows by merging uncompacted changes into the snapshot."""
        bucket_paths, change_paths = self._folders()
        return self._merged(
            self._read(list(bucket_paths.values())), self._read(change_paths)
        ).drop("_batch")

    def _compact(self, batch_id: int) -> None:
        bucket_paths, change_paths = self._folders()
        sizes, n_changes = (
            dict(
                self._bucketed(self._read(folders)).groupBy("_bucket").count().collect()
            )
            for folders in (list(bucket_paths.values()), change_paths)
        )
        stale = [
            bucket
            for bucket, count in n_changes.items()
            if count >= self.compact_share * sizes.get(bucket, 0)
        ]
        merged = self._merged(
            self._read([bucket_paths[b] for b in stale if b in bucket_paths]),
            self._read(change_paths),
        )
        target_bucket = when(col("_bucket").isin(stale), col("_bucket")).otherwise(
            _PENDING
        )
        self._write_snapshot(
            batch_id, self._bucketed(merged).withColumn("_bucket", target_bucket)
        )

    def _merged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        row = struct(*snapshot.columns)
        order_cols = [*self.precedence, "_batch"]
        deduped_changes = changes.groupBy(*self.keys).agg(
            max_by(row, struct(*order_cols)).alias("_new")
        )
        old, new = (
            struct(*(col(side)[name].alias(name) for name in order_cols))
            for side in ("_old", "_new")
        )
        current_row = when(isnull("_new") | (old > new), col("_old")).otherwise(
            col("_new")
        )
        joined = snapshot.select(*self.keys, row.alias("_old")).join(
            deduped_changes, list(self.keys), "full"
        )
        return joined.select(current_row.alias("_row")).select("_row.*")

    def _folders(self) -> tuple[dict[int, str], list[str]]:
        """Return the latest snapshot path of each bucket, and the paths of the uncompacted changes."""
        bucket_paths = {}
        snapshot_ids = self._batches("snapshot", _BEFORE_FIRST_BATCH)
        for batch_id in snapshot_ids:
            folder = self.output.path(f"{self.name}/snapshot/{batch_id}")
            partitions = (
                name
                for name in files.list_folder(self.output.spark, folder)
                if "=" in name
            )
            bucket_paths.pop(_PENDING, None)
            bucket_paths |= {
                int(name.partition("=")[2]): f"{folder}/{name}" for name in partitions
            }
        pending = [bucket_paths.pop(_PENDING)] if _PENDING in bucket_paths else []
        newer_ids = self._batches(
            "changes", snapshot_ids[-1] + 1 if snapshot_ids else 0
        )
        return bucket_paths, pending + [
            self.output.path(f"{self.name}/changes/{batch_id}")
            for batch_id in newer_ids
        ]

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            *self.schema.names, lit(batch_id).cast("bigint").alias("_batch")
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", pmod(xxhash64(*self.keys), lit(self.buckets)))

    def _batches(self, kind: str, min_id: int) -> list[int]:
        """Return the sorted ids of the committed batches in the ``kind`` subfolder, starting at ``min_id``."""
        spark = self.output.spark
        path = self.output.path(f"{self.name}/{kind}")
        ids = sorted(
            int(name)
            for name in files.list_folder(spark, path)
            if name.lstrip("-").isdigit()
        )
        return [
            batch_id
            for batch_id in ids
            if batch_id >= min_id and files.is_committed(spark, f"{path}/{batch_id}")
        ]

    def _write_snapshot(self, batch_id: int, df: DataFrame) -> None:
        self.output.table(
            f"{self.name}/snapshot/{batch_id}", df, partition_by=["_bucket"]
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        spark = self.output.spark
        schema = StructType([*self.schema, StructField("_batch", LongType())])
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*folders) if folders else create_local_df(spark, [], schema)
        )
