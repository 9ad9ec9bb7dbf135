"""Column roles, missing value handling and unpivoting of wide tables.

Projections over all columns are written as SQL strings, which need one JVM call per column instead of one per
operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import DoubleType, FloatType

from siftmill.functions.literals import array_literal, quoted
from siftmill.functions.sequences import feature_array

BINARY = "binary"
CATEGORICAL = "categorical"
NUMERIC = "numeric"
MISSING_SENTINEL = -1


def role_of(name: str) -> str:
    """Infer a column's role: binary if its name contains ``bin``, else categorical if ``cat``, else numeric."""
    return BINARY if "bin" in name else CATEGORICAL if "cat" in name else NUMERIC


def numeric_columns(names: Iterable[str]) -> list[str]:
    """Return the names of the numeric columns."""
    return [name for name in names if role_of(name) == NUMERIC]


def code_columns(names: Iterable[str]) -> list[str]:
    """Return the names of the binary and categorical columns."""
    return [name for name in names if role_of(name) != NUMERIC]


def rewrite_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: float = MISSING_SENTINEL
) -> DataFrame:
    """Replace the sentinel value and NaN with null."""
    expressions = {}
    for name in columns:
        quoted_name = quoted(name)
        nan_clause = (
            f" OR isnan({quoted_name})"
            if isinstance(df.schema[name].dataType, DoubleType | FloatType)
            else ""
        )
        expressions[name] = (
            f"IF({quoted_name} = {sentinel!r}{nan_clause}, NULL, {quoted_name})"
        )
    return rewrite_columns(df, expressions)


def mark_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to integers and tag them as ``categorical`` in column metadata, which Parquet preserves."""
    metadata = {"categorical": True}
    return df.select(
        *(
            (
                col(quoted(name)).cast("int").alias(name, metadata=metadata)
                if name in columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot to one row per cell, with its index in ``columns`` as ``position`` and its ``value`` as a double.

    Grouping by position profiles any number of columns with one small aggregation.
    """
    return df.select(
        *passthrough_cols, posexplode(feature_array(columns)).alias("position", "value")
    )


def column_name_at(columns: Sequence[str], position: str = "position") -> Column:
    """Look up the column name for the index stored in ``position``."""
    return array_literal(columns, "string")[col(position)]
