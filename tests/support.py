"""Shared test helpers: DuckDB queries over the data directory, row comparison and brute-force metrics."""

import time
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def read_rows(path: str | Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return abs(left - right) <= 1e-9 * max(1.0, abs(right))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    assert actual.column_names == expected.column_names
    types = list(map(_type_name, expected.schema.types))
    assert list(map(_type_name, actual.schema.types)) == types
    assert actual.num_rows == expected.num_rows
    exact_indices = [index for index, name in enumerate(types) if "double" not in name]
    double_indices = [index for index, name in enumerate(types) if name == "double"]

    def sort_key(row: tuple) -> tuple:
        return repr([row[index] for index in exact_indices]), [
            row[index] or 0.0 for index in double_indices
        ]

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(zip(*table.to_pydict().values()), key=sort_key)

    mismatches = [
        pair
        for pair in zip(sort_rows(actual), sort_rows(expected))
        if not _is_close(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def f1_score(labels, predictions) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    return float(2 * (labels * predictions).sum() / (labels.sum() + predictions.sum()))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_files(spark):
    """Return the size in bytes of each shuffle file of a local session, keyed by path."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def remaining_shuffle_files(spark, files_before, min_bytes=0):
    """Wait briefly for Spark to clean up released shuffles, then return the shuffle files not in ``files_before``."""
    time.sleep(2)
    return [
        path
        for path, size in shuffle_files(spark).items()
        if path not in files_before and size >= min_bytes
    ]
