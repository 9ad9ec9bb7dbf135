"""Embed fitted values in a query plan as literals, using one JVM call regardless of the number of values."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array column with elements of ``element_type``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def sql_string(value: str) -> str:
    """Format a string as a SQL expression that is independent of the session's quote and backslash handling."""
    return (
        f"'{value}'"
        if value.isalnum()
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def sql_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum of ``terms`` as a balanced tree, so the expression stays shallow even with many terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    return (
        f"({sql_sum(terms[: len(terms) // 2])} + {sql_sum(terms[len(terms) // 2 :])})"
    )


def longest_match_regex(words: Collection[str]) -> str:
    """Build a regex that matches the longest of ``words`` starting at the current position.

    Common prefixes are factored out as in a trie, so matching cost scales with word length rather than word count.
    """
    if not words:
        return "(?!)"
    branches = []
    for _, group in groupby(sorted(set(words) - {""}), key=lambda word: word[0]):
        group_words = list(group)
        prefix = commonprefix(group_words)
        escaped = "".join(
            char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
            for char in prefix
        )
        branches.append(
            escaped + longest_match_regex([word[len(prefix) :] for word in group_words])
        )
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)})" + ("?" if "" in words else "")
