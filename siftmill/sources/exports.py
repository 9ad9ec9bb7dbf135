"""Read and write order-sensitive files: tables without ids, label-only submissions and embedding viewer input."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    format_string,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    when,
)

from siftmill.functions.literals import quoted
from siftmill.operators.ordering import number_within
from siftmill.sources import files
from siftmill.sources.csv_files import CSV_OPTIONS, position_in_files
from siftmill.sources.outputs import JobOutput

NAMES_FILE, VECTORS_FILE = "meta.tsv", "vecs.tsv"


def write_label_files(
    output: JobOutput,
    name: str,
    df: DataFrame,
    sort_key: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write the ``label`` column as one CSV per ``partition_by`` group, sorted by the non-null column ``sort_key``.

    Each CSV is a folder of part files to be concatenated in name order, so large outputs are written in parallel.
    Only the first part file has the header.
    """
    groups = (
        df.select(*partition_by).distinct() if partition_by else output.spark.range(1)
    )
    headers = groups.select(
        *partition_by, lit(None).alias(sort_key), lit("label").alias("label")
    )
    lines = (
        df.select(*partition_by, sort_key, col("label").cast("string"))
        .union(headers)
        .sort(*partition_by, sort_key)
        .drop(sort_key)
    )
    lines.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(
        output.path(name), mode="overwrite", nullValue='""'
    )


def write_single_csv(output: JobOutput, name: str, df: DataFrame, sort_key: str) -> str:
    """Write ``df`` to the single file ``<name>.csv``, sorted by the non-null column ``sort_key``, and return its path.

    The sort key is not written. Null and empty values become empty fields, and all others are quoted. Records are
    sorted and formatted in parallel into part files in the folder ``name``, which are then concatenated.
    """
    columns = [column for column in df.columns if column != sort_key]
    string_values = (col(quoted(column)).cast("string") for column in columns)
    fields = (
        when(value != "", format_string('"%s"', replace(value, lit('"'), lit('""'))))
        for value in string_values
    )
    records = df.select(sort_key, array_join(array(*fields), ",", "").alias("record"))
    csv.writer(header := io.StringIO()).writerow(columns)
    lines = records.union(
        output.spark.range(1).select(
            lit(None), lit(header.getvalue().removesuffix("\r\n"))
        )
    )
    lines.sort(sort_key).drop(sort_key).write.mode("overwrite").text(
        output.path(name), compression="none"
    )
    merge_part_files(output, name, f"{name}.csv")
    return output.path(f"{name}.csv")


def read_label_files(
    spark: SparkSession, path: str, partition_column: str
) -> DataFrame:
    """Read partitioned label files as the integer ``partition_column``, a 1-based ``line_no`` and ``label``."""
    lines = spark.read.options(**CSV_OPTIONS).csv(
        path, schema=f"label string, {partition_column} bigint"
    )
    numbered_df = number_within(
        lines.withColumn("position", position_in_files()),
        [partition_column],
        ["position"],
        "number",
    )
    return numbered_df.filter(col("number") > 1).select(
        partition_column, (col("number") - 1).alias("line_no"), "label"
    )


def merge_part_files(output: JobOutput, name: str, file_name: str) -> None:
    """Concatenate the part files in the folder ``name`` into the single file ``file_name``, keeping the originals.

    A file can only have one writer, so the parts are streamed sequentially through a small buffer and can be any size.
    """
    folder = output.path(name)
    part_paths = [
        f"{folder}/{part}"
        for part in files.list_folder(output.spark, folder)
        if part[0] not in "._"
    ]
    files.concatenate_files(output.spark, part_paths, output.path(file_name))


def write_embeddings(
    output: JobOutput, tokens: Sequence[str], vectors: Sequence[Sequence[float]]
) -> None:
    """Write a model's fixed-size vocabulary to ``meta.tsv`` and its vectors to ``vecs.tsv`` in the same order."""
    if len(tokens) != len(vectors) or any(
        char in token for token in tokens for char in "\t\r\n"
    ):
        raise ValueError(
            "every vector needs exactly one name, without tabs or line breaks"
        )
    vector_lines = [
        "\t".join(repr(float(value)) for value in vector) for vector in vectors
    ]
    for file_name, lines in ((NAMES_FILE, tokens), (VECTORS_FILE, vector_lines)):
        files.write_bytes(
            output.spark,
            output.path(file_name),
            "".join(f"{line}\n" for line in lines).encode(),
        )


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported embeddings as a 1-based ``line_no``, ``token`` and ``vector``."""

    def read_lines(file_name: str, column: str) -> DataFrame:
        content = spark.read.text(f"{folder}/{file_name}", wholetext=True)
        return content.select(
            posexplode(regexp_extract_all("value", lit(r"([^\n]*)\n"))).alias(
                "index", column
            )
        )

    joined_df = read_lines(NAMES_FILE, "token").join(
        read_lines(VECTORS_FILE, "numbers"), "index"
    )
    vector = split("numbers", "\t").cast("array<double>")
    return joined_df.select(
        (col("index") + 1).alias("line_no"), "token", vector.alias("vector")
    )
