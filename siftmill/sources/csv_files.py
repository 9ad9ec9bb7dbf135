"""Read and write standard CSV with headers: quotes are doubled, backslashes are literal, fields may span lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from siftmill.functions.literals import quoted
from siftmill.operators.columns import rewrite_columns
from siftmill.sources.files import file_name
from siftmill.sources.outputs import JobOutput

CSV_OPTIONS = {
    "escape": '"',
    # The default would treat NUL characters in the data as escape characters.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A record ends at the first unquoted line break. Possessive quantifiers keep matching linear and avoid deep recursion.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIRST_LINE_PATTERN = r"\A[^\n]*+"


def read_header(spark: SparkSession, path: str, multi_line: bool = True) -> list[str]:
    """Return the column names of a CSV file, or of the first file in a folder."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .csv(path, header=True, multiLine=multi_line)
        .columns
    )


def build_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the string expression ``expr`` to ``data_type``, accepting ``1.0`` as an integer."""
    normalized = (
        f"regexp_replace({expr}, '[.]0+$', '')"
        if isinstance(data_type, IntegralType)
        else expr
    )
    return f"CAST({normalized} AS {data_type.simpleString()})"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType] | None = None,
    default_type: DataType = StringType(),
    multi_line: bool = True,
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read a CSV file or folder, using ``types`` for the declared columns and ``default_type`` for the rest.

    A mismatched header or malformed record fails the read. Empty fields are null. Integers may be formatted as
    ``1.0``, which is how many tools export nullable integer columns. Disable ``multi_line`` when no field contains
    a line break, so that Spark can split large files across tasks. Pass ``reader`` to get a streaming DataFrame.
    """
    options = {**CSV_OPTIONS, "header": True, "multiLine": multi_line}
    column_types = {
        name: (types or {}).get(name, default_type)
        for name in read_header(spark, path, multi_line)
    }
    integer_casts = {
        name: build_cast_sql(quoted(name), data_type)
        for name, data_type in column_types.items()
        if isinstance(data_type, IntegralType)
    }
    fields = [
        StructField(name, StringType() if name in integer_casts else data_type)
        for name, data_type in column_types.items()
    ]
    strict_reader = (reader or spark.read).options(
        **options, enforceSchema=False, mode="FAILFAST"
    )
    return rewrite_columns(
        strict_reader.csv(path, schema=StructType(fields)), integer_casts
    )


def write_csv(
    output: JobOutput, name: str, df: DataFrame, quote_all: bool = True
) -> None:
    """Write ``df`` as CSV that round-trips through ``read_csv``, except that empty strings become null.

    ``quote_all`` can be disabled for numeric-only tables.
    """
    df.write.options(**CSV_OPTIONS).csv(
        output.path(name), mode="overwrite", header=True, quoteAll=quote_all
    )


def format_float_columns(df: DataFrame) -> DataFrame:
    """Format floating-point columns as strings for export: whole numbers without a decimal point, NaN as null."""
    format_exprs = {}
    for field in df.schema:
        if isinstance(field.dataType, DoubleType | FloatType):
            x = quoted(field.name)
            format_exprs[field.name] = (
                f"CASE WHEN {x} <> rint({x}) THEN STRING({x}) WHEN abs({x}) < 1e18 THEN STRING(BIGINT({x})) "
                f"WHEN {x} <> DOUBLE('NaN') THEN format_string('%.0f', {x}) END"
            )
    return rewrite_columns(df, format_exprs)


def position_in_files() -> Column:
    """Return a sort key that orders the rows of a file scan by file name, then by position within the file."""
    return struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )


def with_file_metadata(scan: DataFrame) -> DataFrame:
    """Select ``file_name``, ``exported_at`` and ``content`` from a batch or streaming ``wholetext`` scan."""
    modified_at = col("_metadata.file_modification_time")
    return scan.select(
        file_name(), modified_at.alias("exported_at"), col("value").alias("content")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_record_fields(record: Column, n_fields: int) -> Column:
    """Parse a record into an array, or null unless it has ``n_fields`` well-formed fields. Empty fields become null."""
    # Split fields with a regex because from_csv drops NUL and U+FFFF characters.
    fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        _unquote_field,
    )
    return when(record.rlike(rf"\A{','.join([_FIELD_PATTERN] * n_fields)}\z"), fields)


def parse_records(
    files_df: DataFrame, schema: StructType, patterns: Mapping[str, str]
) -> DataFrame:
    """Parse the CSV file in each row's ``content`` into validated records. ``files_df`` may be a stream.

    The header and empty lines are skipped. Each record keeps its file's other columns and gains ``record_no``,
    ``status`` and the fields of ``schema``. The status is ``good`` if the record has exactly those fields, each
    casts to its type, and each field listed in ``patterns`` matches its regex. Otherwise the status is ``bad``,
    the fields are null and ``raw`` holds the original text. Records are repartitioned before parsing to avoid
    skew from a single very large file.
    """
    metadata_columns = [name for name in files_df.columns if name != "content"]
    raw_records = regexp_extract_all(
        regexp_replace("content", _FIRST_LINE_PATTERN, ""), lit(_RECORD_PATTERN), 0
    )
    records = files_df.select(
        *metadata_columns, posexplode(raw_records).alias("record_no", "raw")
    )
    records = records.repartition(*metadata_columns, "record_no").withColumn(
        "fields", parse_record_fields(col("raw"), len(schema))
    )

    raw_fields = {name: get("fields", index) for index, name in enumerate(schema.names)}
    typed_fields = {
        field.name: raw_fields[field.name].try_cast(field.dataType) for field in schema
    }
    checks = [
        raw_fields[name].isNull() | typed_fields[name].isNotNull()
        for name in schema.names
    ]
    checks += [
        coalesce(raw_fields[name], lit("")).rlike(rf"\A(?:{pattern})\z")
        for name, pattern in patterns.items()
    ]
    is_valid = reduce(and_, checks, col("fields").isNotNull())
    validated_df = records.withColumn("status", when(is_valid, "good").otherwise("bad"))
    values = (
        when(col("status") == "good", value).alias(name)
        for name, value in typed_fields.items()
    )
    raw = when(col("status") == "bad", col("raw")).alias("raw")
    return validated_df.select(
        *metadata_columns,
        (col("record_no") + 1).alias("record_no"),
        "status",
        raw,
        *values,
    )
