"""Write a job's tables and reports to its output folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from siftmill.functions.literals import quoted
from siftmill.session import new_temp_path, run_in_parallel
from siftmill.sources import files

log = logging.getLogger(__name__)

JOB_MARKER_FILE = "_job.json"


class Saveable(Protocol):
    def save(self, spark: SparkSession, folder: str) -> None: ...


class JobOutput:
    """A job's output folder, with named tables stored as Parquet and small reports as JSON.

    If ``folder`` is omitted, a new one is created in the shared folder. Rerunning into the same folder overwrites the
    job's previous results. Any other non-empty folder is rejected to avoid overwriting unrelated data.
    """

    def __init__(
        self, spark: SparkSession, job: str, folder: str | None = None
    ) -> None:
        self.spark, self.job = spark, job
        self.folder = str(folder).rstrip("/") if folder else new_temp_path(spark, job)
        entries = files.list_folder(spark, self.folder)
        if not entries:
            files.write_json(spark, self.path(JOB_MARKER_FILE), {"job": job})
        elif JOB_MARKER_FILE not in entries or files.read_json(
            spark, self.path(JOB_MARKER_FILE)
        ) != {"job": job}:
            raise FileExistsError(
                f"{self.folder} is neither empty nor an earlier output of {job}"
            )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: Any
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
        df.write.options(**options).parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        log.info("wrote %s", self.path(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df

    def tables(self, **dfs_by_name: DataFrame) -> None:
        """Write independent tables in parallel."""
        run_in_parallel(
            self.spark,
            *(partial(self.table, name, df) for name, df in dfs_by_name.items()),
        )

    def document(self, name: str, content: Any) -> None:
        """Write ``content`` as ``<name>.json``, and log it."""
        files.write_json(self.spark, self.path(f"{name}.json"), content)
        log.info("%s: %s", name, content)

    def model(self, name: str, model: Saveable) -> str:
        """Save ``model`` to a new versioned folder, then point ``<name>.json`` to it. Return the folder's path."""
        version = f"{name}-{uuid.uuid4().hex}"
        model.save(self.spark, self.path(version))
        self.document(name, {"folder": version})
        return self.path(version)

    def saved_model(self, name: str) -> str | None:
        """Return the path of the latest model saved as ``name``, or None if there is none."""
        return saved_model(self.spark, self.folder, name)


def saved_model(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the latest model saved as ``name`` in a job's output ``folder``, or None if there is none."""
    pointer_path = f"{folder}/{name}.json"
    return (
        f"{folder}/{files.read_json(spark, pointer_path)['folder']}"
        if files.exists(spark, pointer_path)
        else None
    )
