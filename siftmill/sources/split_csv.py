"""Read large CSV files with multi-line fields in parallel. Spark's ``multiLine`` mode uses only one task per file.

A newline ends a record if and only if an even number of quotes precedes it in the file. The first pass counts the
quotes in each file split, and the records that start there for both initial states (inside or outside quotes). A
prefix scan over these counts gives each split its actual state and first record number (Ge et al., 2019). The second
pass then parses all splits in parallel. Only records that span a split or Arrow batch boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    left,
    length,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StringType

from siftmill.functions.literals import array_literal, quoted
from siftmill.operators.joins import require_broadcastable
from siftmill.session import new_temp_path
from siftmill.sources.csv_files import (
    build_cast_sql,
    read_header,
    position_in_files,
    read_csv,
    parse_record_fields,
)

SPLIT_SIZE_SETTING = "spark.siftmill.csvPortionBytes"
DEFAULT_SPLIT_BYTES = 64 * 2**20
_SPLIT_COUNTS_SCHEMA = (
    "file string, start bigint, quotes bigint, if_outside bigint, if_inside bigint"
)
_FRAGMENT_SCHEMA = (
    "record_no bigint, start bigint, run bigint, is_whole boolean, raw string"
)


class _LineBlock(NamedTuple):
    """Consecutive lines of a split. ``quotes`` is the split's quote count before each line and after the last."""

    portion: tuple[str, int]
    texts: pa.Array
    quotes: np.ndarray

    def starts(self, starts_in_quotes: int) -> np.ndarray:
        """Return a mask of the non-blank lines that start a record, given the split's initial quote state."""
        is_blank = pc.is_in(self.texts, pa.array(["", "\r"])).to_numpy(
            zero_copy_only=False
        )
        return (self.quotes[:-1] % 2 == starts_in_quotes) & ~is_blank


def _iter_line_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_LineBlock]:
    previous = None
    for batch in filter(len, batches):
        paths, offsets, lines = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        n_quotes = pc.count_substring(lines, '"').to_numpy()
        for start, end in pairwise([0, *np.flatnonzero(is_new_split) + 1, len(batch)]):
            split = paths[start].as_py(), offsets[start].as_py()
            n_prior = (
                previous.quotes[-1] if previous and previous.portion == split else 0
            )
            yield (
                previous := _LineBlock(
                    split,
                    lines[start:end],
                    np.append(n_prior, n_quotes[start:end]).cumsum(),
                )
            )


def _count_quotes_and_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, blocks in groupby(_iter_line_blocks(batches), attrgetter("portion")):
        n_quotes, if_outside, if_inside = zip(
            *((b.quotes[-1], b.starts(0).sum(), b.starts(1).sum()) for b in blocks)
        )
        row = [*split, n_quotes[-1], sum(if_outside), sum(if_inside)]
        yield pa.record_batch(
            [[value] for value in row],
            ["file", "start", "quotes", "if_outside", "if_inside"],
        )


def _compute_split_offsets(
    lines: DataFrame,
) -> dict[tuple[str, int], tuple[int, int, int, int]]:
    """Map each split to (initial quote state, preceding record count, header position, file number).

    Record counts and header positions span all files and include headers. Positions and file numbers are 1-based.
    """
    split_offsets, n_records = {}, 0
    by_file = groupby(
        sorted(
            lines.mapInArrow(_count_quotes_and_records, _SPLIT_COUNTS_SCHEMA).collect()
        ),
        attrgetter("file"),
    )
    for file_no, (file, splits) in enumerate(by_file, 1):
        in_quotes, header_position = 0, n_records + 1
        for _, start, n_quotes, *records_by_state in splits:
            split_offsets[file, start] = in_quotes, n_records, header_position, file_no
            in_quotes, n_records = (
                in_quotes + n_quotes
            ) % 2, n_records + records_by_state[in_quotes]
        if in_quotes or n_records < header_position:
            raise ValueError(f"{file} has no header, or a quote that is never closed")
    return split_offsets


def _assemble_records(
    beginnings: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into records, or into fragments at block boundaries. The header of file n is numbered -n."""
    for split, blocks in groupby(_iter_line_blocks(batches), attrgetter("portion")):
        starts_in_quotes, n_prior, header_position, file_no = beginnings.value[split]
        for block_no, block in enumerate(blocks):
            is_start = block.starts(starts_in_quotes)
            in_quotes = block.quotes % 2 != starts_in_quotes
            line_idx = np.flatnonzero(is_start | in_quotes[:-1])
            positions, first_idx = np.unique(
                n_prior + is_start.cumsum()[line_idx], return_index=True
            )
            bounds = np.append(first_idx, len(line_idx)).astype(np.int32)
            n_prior = n_prior + is_start.sum()
            yield pa.record_batch(
                {
                    "record_no": np.where(positions == header_position, 0, positions)
                    - file_no,
                    "start": np.full(len(positions), split[1]),
                    "run": np.full(len(positions), block_no),
                    "is_whole": ~in_quotes[line_idx[first_idx]]
                    & ~in_quotes[line_idx[bounds[1:] - 1] + 1],
                    "raw": pc.binary_join(
                        pa.ListArray.from_arrays(bounds, block.texts.take(line_idx)),
                        "\n",
                    ),
                }
            )


def _session_with_split_size(spark: SparkSession, portion_bytes: int) -> SparkSession:
    """Create a session that splits files at the same offsets in every scan, without changing the caller's config."""
    session = spark.newSession()
    overrides = {
        "spark.sql.files.maxPartitionBytes": portion_bytes,
        "spark.sql.files.minPartitionNum": 1,
    }
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _get_split_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SPLIT_SIZE_SETTING, str(DEFAULT_SPLIT_BYTES)))


def read_split_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType] | None = None,
    portion_bytes: int | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file with a header, or a folder of them, as ``record_no`` plus the header's columns.

    Records are numbered consecutively from 1, across files in name order. Columns without a declared type are
    strings, empty fields are null, and blank lines between records are skipped. Records may end in LF or CRLF.
    Quotes must enclose a field or be escaped by doubling inside one; a malformed record or mismatched header fails
    the read. The result does not depend on ``portion_bytes``, the split size per task. Records are parsed once and
    materialized in the shared folder.
    """
    names = read_header(spark, path)
    session = _session_with_split_size(spark, portion_bytes or _get_split_bytes(spark))
    lines = session.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    offsets = _compute_split_offsets(lines)
    require_broadcastable(spark, 48 * len(offsets), "the beginning of every portion")
    fragments = lines.mapInArrow(
        partial(_assemble_records, spark.sparkContext.broadcast(offsets)),
        _FRAGMENT_SCHEMA,
    )

    raw = col("raw")
    is_whole = col("is_whole")
    record_no = col("record_no")
    record = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
    error_location = when(
        record_no > 0, format_string("record %d", record_no)
    ).otherwise("a header")
    parse_error = raise_error(
        concat(error_location, lit(f" of {path} does not fit the columns {names}"))
    )
    fields = coalesce(parse_record_fields(record, len(names)), parse_error)
    parsed = fragments.withColumns(
        {"fields": when(is_whole, fields), "raw": when(~is_whole, raw)}
    )
    parsed.write.parquet(temp_path := new_temp_path(spark, "records"))
    staged = spark.read.schema(parsed.schema).parquet(temp_path)

    sorted_fragments = sort_array(collect_list(struct("start", "run", "raw")))["raw"]
    reassembled = (
        staged.filter(~is_whole)
        .groupBy(record_no)
        .agg(array_join(sorted_fragments, "\n").alias("raw"))
    )
    records = (
        staged.filter(is_whole)
        .select(record_no, "fields")
        .union(reassembled.select(record_no, fields))
    )
    mismatches = zip_with(
        "fields",
        array_literal(names, "string"),
        lambda actual, expected: actual != expected,
    )
    if not records.filter((record_no < 0) & array_contains(mismatches, True)).isEmpty():
        raise ValueError(f"the files of {path} must all have the header {names}")
    types = dict.fromkeys(names, StringType()) | dict(types or {})
    casts = (
        f"{build_cast_sql(f'fields[{index}]', types[name])} AS {quoted(name)}"
        for index, name in enumerate(names)
    )
    return records.filter(record_no > 0).selectExpr("record_no", *casts)


def read_text_csv(
    spark: SparkSession, path: str, types: Mapping[str, DataType], position_col: str
) -> DataFrame:
    """Read CSV files with multi-line fields and add ``position_col``, a sort key that gives the file order.

    If no file exceeds the split size, use a regular scan. Otherwise use the split reader, which returns the same rows.
    """
    if (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > _get_split_bytes(spark))
        .isEmpty()
    ):
        return read_csv(spark, path, types).withColumn(
            position_col, position_in_files()
        )
    records = read_split_csv(spark, path, types)
    sort_key = expr(
        f"named_struct('file_name', '', 'file_block_start', 0L, 'row', {quoted(position_col)})"
    )
    return records.toDF(position_col, *records.columns[1:]).withColumn(
        position_col, sort_key
    )
