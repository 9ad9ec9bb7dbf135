"""Read image files and decode them in the JVM.

Decoded rows have a ``file_name`` and an ``image`` struct of ``height``, ``width`` and ``rgb`` (three bytes per pixel,
row-major from the top left). ``image`` is null if the file is truncated, is not an image or exceeds 268 million pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    conv,
    lit,
    octet_length,
    startswith,
    substring,
    when,
)

from siftmill.sources.files import file_name, list_scanned_files
from siftmill.sources.java_functions import call_java_udf

# Magic bytes for PNG, BMP and JPEG files, and the IEND chunk that terminates a PNG.
_PNG = b"\x89PNG\r\n\x1a\n"
_BMP = b"BM"
_JPEG = b"\xff\xd8\xff"
_PNG_END = b"\0\0\0\0IEND\xaeB`\x82"


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in ``folder`` as a row with ``file_name`` and ``content``.

    Spark skips empty files when scanning, so they are added back from the file listing to be reported too.
    """
    scan = spark.read.format("binaryFile").load(folder)
    empty_files = list_scanned_files(scan).join(
        scan.select(file_name()), "file_name", "anti"
    )
    return scan.select(file_name(), "content").union(
        empty_files.withColumn("content", lit(b""))
    )


def decode_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode PNG, BMP and JPEG files directly from ``folder``."""
    return decode_table(read_image_folder(spark, folder), jpeg=True)


def decode_table(files_df: DataFrame, jpeg: bool = False) -> DataFrame:
    """Decode PNG, BMP and optionally JPEG images from a DataFrame with ``file_name`` and ``content`` columns.

    This is a projection of the binary column, with no writes or shuffles. Grayscale is expanded to RGB,
    palettes are resolved, and alpha is dropped.
    """
    is_decodable = _is_complete_image() | (
        lit(jpeg) & startswith("content", lit(_JPEG))
    )
    content = when(is_decodable, col("content"))
    image = call_java_udf(
        files_df.sparkSession,
        "DecodeImage",
        "height int, width int, rgb binary",
        content,
    )
    return files_df.select("file_name", image.alias("image"))


def _is_complete_image() -> Column:
    """Check whether ``content`` is a PNG with an IEND chunk, or a BMP of at least the size declared in its header."""
    content = col("content")
    declared_size = conv(
        F.hex(concat(*(substring(content, position, 1) for position in (6, 5, 4, 3)))),
        16,
        10,
    )
    is_png = startswith(content, lit(_PNG)) & contains(content, lit(_PNG_END))
    is_bmp = startswith(content, lit(_BMP)) & (
        declared_size.try_cast("bigint") <= octet_length(content)
    )
    return coalesce(is_png | is_bmp, lit(False))
