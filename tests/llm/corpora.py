"""Small synthetic corpora for testing the corpus operators."""

import random
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siftmill.session import create_local_df
from tests.support import read_rows

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ri",
    "vo",
    "pe",
    "du",
    "gan",
    "fel",
    "hor",
    "bis",
]
# Intermediate and output column names that input columns may collide with.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "block",
    "part",
    "document",
    "fields",
    "score",
    "words",
    "word",
    "count",
    "label",
    "a.b`c",
]


def random_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_documents_df(
    spark, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("untouched")
            for name in [*CONFLICTING_COLUMNS, *extra_cols]
            if name not in df.columns
        }
    )


def held_out_predictions(
    scored_df: DataFrame, folder: str, label_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Validate each row's score and holdout flag, then return the labels and predictions of the held-out documents."""
    labels = {
        row["doc_id"]: row[label_col] for row in read_rows(f"{folder}/labels.parquet")
    }
    rows = scored_df.collect()
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows
    )
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and labels.get(row.doc_id) is not None
    ]
    return tuple(np.array(pairs).T)
