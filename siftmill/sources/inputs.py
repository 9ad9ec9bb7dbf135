"""Locate inputs, read them in any supported format, and validate their schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import DoubleType

from siftmill.functions.text import TextCleaner
from siftmill.operators.ordering import add_row_number
from siftmill.session import repartition_small_scan
from siftmill.sources import files
from siftmill.sources.csv_files import read_csv, with_file_metadata
from siftmill.sources.image_files import decode_folder, decode_table, read_image_folder
from siftmill.sources.schemas import (
    FOOD_IMAGES,
    FOOD_MANIFEST,
    NEWS,
    STOP_WORDS,
    TWEET_FILES,
    InputSpec,
    SchemaError,
)
from siftmill.sources.split_csv import read_text_csv

CATALOG_PREFIX = "table:"
MAX_STOP_WORDS = 100_000
NEWS_FILES = ("train", "val", "test")
MANIFEST_FILES = ("train", "test")
# Maps the headers commonly used in published image manifests to schema column names.
MANIFEST_HEADERS = {"ImageId": "image_id", "ClassName": "class_name"}


@dataclass(frozen=True)
class Locations:
    """Locations of a job's inputs.

    In ``folder``, an input is ``<name>.parquet``, ``<name>.csv`` or a folder ``<name>`` of raw files. ``named``
    overrides the location of individual inputs with a path in one of these formats or ``table:<catalog table>``.
    """

    folder: str | None = None
    named: Mapping[str, str] = field(default_factory=dict)

    def find(self, spark: SparkSession, name: str) -> str:
        if name in self.named:
            return self.named[name].rstrip("/")
        for suffix in (".parquet", ".csv", "") if self.folder else ():
            if files.exists(spark, candidate := f"{self.folder}/{name}{suffix}"):
                return candidate
        raise FileNotFoundError(
            f"the input {name} was not named and is not in the folder {self.folder}"
        )


DataLocation = str | Locations


def resolve_input_location(
    spark: SparkSession, data: DataLocation, spec: InputSpec
) -> str:
    """Return the location of an input. If ``data`` is a string, it is the folder containing all inputs."""
    return (data if isinstance(data, Locations) else Locations(str(data))).find(
        spark, spec.name
    )


def detect_storage_format(
    spark: SparkSession, location: str
) -> Literal["catalog", "parquet", "raw"]:
    """Detect an input's storage format. Folders need no suffix, so any job's output table can be used as an input."""
    if location.startswith(CATALOG_PREFIX):
        return "catalog"
    is_parquet = location.endswith(".parquet") or (
        files.first_data_file(spark, location) or ""
    ).endswith(".parquet")
    return "parquet" if is_parquet else "raw"


def read_input(spark: SparkSession, data: DataLocation, spec: InputSpec) -> DataFrame:
    """Read an input and conform it to its declared schema, raising ``SchemaError`` on a mismatch."""
    location = resolve_input_location(spark, data, spec)
    storage_format = detect_storage_format(spark, location)
    if storage_format == "catalog":
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    elif storage_format == "parquet":
        df = spark.read.parquet(location)
    elif spec == FOOD_IMAGES:
        df = read_image_folder(spark, location)
    elif spec == TWEET_FILES:
        df = with_file_metadata(spark.read.text(location, wholetext=True))
    elif spec == NEWS and not location.endswith(".csv"):
        df = read_file_set(spark, location, NEWS, NEWS_FILES)
    elif spec == FOOD_MANIFEST and not location.endswith(".csv"):
        df = read_file_set(
            spark, location, FOOD_MANIFEST, MANIFEST_FILES, MANIFEST_HEADERS
        )
    elif spec.has_features:
        df = read_csv(spark, location, spec.types, DoubleType(), multi_line=False)
    elif spec.has_text:
        df = read_text_csv(spark, location, spec.types, "_position")
    else:
        df = read_csv(spark, location, spec.types, multi_line=False)
    return spec.conform(df)


def read_photos(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read and decode the ``food_images`` input. JPEGs are supported only when it is a folder of raw files."""
    location = resolve_input_location(spark, data, FOOD_IMAGES)
    if detect_storage_format(spark, location) == "raw":
        return decode_folder(spark, location)
    return decode_table(
        repartition_small_scan(read_input(spark, data, FOOD_IMAGES), "file_name")
    )


def read_file_set(
    spark: SparkSession,
    folder: str,
    spec: InputSpec,
    splits: Sequence[str],
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read and union ``<split>.csv`` for each dataset split, recording each row's split in ``source_file``.

    The schema's first column is the key and its last is the label, which is optional for the ``test`` split.
    If any file lacks the key column, all rows are numbered in file order instead.
    """
    key_column, _, *content_columns, label_column = spec.schema.names
    split_dfs = []
    for index, split in enumerate(splits):
        df = read_text_csv(spark, f"{folder}/{split}.csv", spec.types, "_position")
        df = df.withColumn("_position", struct(lit(index).alias("part"), "_position"))
        df = df.withColumnsRenamed(dict(column_mapping or {})).withColumn(
            "source_file", lit(split)
        )
        if missing := {
            *content_columns,
            *([] if split == "test" else [label_column]),
        } - set(df.columns):
            raise SchemaError(
                f"{spec.name}: {split}.csv lacks {', '.join(sorted(missing))}"
            )
        split_dfs.append(df)
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), split_dfs
    )
    if not all(key_column in df.columns for df in split_dfs):
        combined_df = add_row_number(
            combined_df.drop(key_column), ["_position"], key_column
        )
    return spec.conform(combined_df)


def read_cleaner(
    spark: SparkSession,
    data: DataLocation,
    min_length: int = 4,
    letters_only: bool = False,
) -> TextCleaner:
    """Build a ``TextCleaner`` that removes the words listed in the ``stop_words`` input."""
    rows = (
        read_input(spark, data, STOP_WORDS).dropna().limit(MAX_STOP_WORDS + 1).collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop word list holds at most {MAX_STOP_WORDS} words")
    return TextCleaner(sorted({row.word for row in rows}), min_length, letters_only)
