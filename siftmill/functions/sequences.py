"""Fixed-length id sequences and feature arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, expr, lit

from siftmill.functions.literals import quoted

PADDING_ID = 0
SEQUENCE_LENGTH = 25


def pad_sequence(ids: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """Truncate ``ids`` to ``length``, or right-pad them with ``PADDING_ID``."""
    return F.slice(concat(ids, array_repeat(lit(PADDING_ID), length)), 1, length)


def feature_array(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a single array of doubles, preserving nulls."""
    elements = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return expr(f"CAST(array({elements}) AS ARRAY<DOUBLE>)")


def feature_columns(features_col: str, names: Sequence[str]) -> list[Column]:
    """Expand the array column ``features_col`` into separate columns with the given ``names``."""
    return [
        expr(f"{quoted(features_col)}[{index}] AS {quoted(name)}")
        for index, name in enumerate(names)
    ]
