"""Helpers for building document join keys and adding computed columns back to rows with any schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from siftmill.functions.literals import quoted
from siftmill.operators.joins import fits_broadcast


def column(name: str) -> Column:
    """Return the column with exactly this name, quoting any special characters."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, treating null as empty and replacing invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def bytes_or_empty(name: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(column(name).cast("binary"), lit(b""))


def document_key(key: str, text: str) -> Column:
    """Build a non-null join key that distinguishes different texts even when their ids are equal or null."""
    return struct(column(key).alias("id"), xxhash64(column(text)).alias("digest"))


def to_row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(column, df.columns)).alias("row")


def expand_row_struct(
    df: DataFrame, new_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, which replace any columns of the same name."""
    new_cols = new_cols or {}
    row_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in map(str.lower, new_cols)
    )
    return df.select(
        *(col("row")[name].alias(name) for name in row_cols),
        *(c.alias(n) for n, c in new_cols.items()),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it is within the threshold, to avoid shuffling document text."""
    return broadcast(df) if fits_broadcast(df) else df
