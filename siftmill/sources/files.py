"""Small-file I/O and directory listings, using the Hadoop FileSystem API to support any URI."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode

_COPY_BUFFER_BYTES = 2**20


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry in ``folder`` to its size in bytes, sorted by name. Return an empty dict for a missing folder."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return dict(
        sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
    )


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file found at or below ``path``, if any, without a full listing."""
    fs, hadoop_path = _resolve(spark, path)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries is not None and entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name[0] not in "._" and (
            data_file := (
                first_data_file(spark, f"{path}/{name}")
                if entry.isDirectory()
                else name
            )
        ):
            return data_file
    return None


def get_file_version(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size and modification time of a file."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return {"bytes": status.getLen(), "modified": status.getModificationTime()}


def file_name(encoded_name: Column | str = "_metadata.file_name") -> Column:
    """Return the decoded source file name for each row of a file scan. Spark reports it URL-encoded."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def count_scanned_files(scan: DataFrame) -> int:
    """Return the number of input files in a scan."""
    return len(scan._jdf.inputFiles())


def list_scanned_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each input file in a scan. The listing stays in the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    input_files = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toList()
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).select(
        file_name(substring_index("value", "/", -1))
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def claim(spark: SparkSession, finished: str, path: str) -> bool:
    """Rename the file ``finished`` to ``path`` without overwriting. Return False if ``path`` already exists."""
    fs_package = spark._jvm.org.apache.hadoop.fs
    fs, target = _resolve(spark, path)
    fs.mkdirs(target.getParent())
    context = fs_package.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    no_overwrite = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 0)
    try:
        context.rename(
            fs.makeQualified(fs_package.Path(finished)),
            fs.makeQualified(target),
            no_overwrite,
        )
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise
    return True


def concatenate_files(spark: SparkSession, pieces: Sequence[str], path: str) -> None:
    """Stream the files in ``pieces`` sequentially into ``path``, overwriting any existing file."""
    target_fs, target = _resolve(spark, path)
    with closing(target_fs.create(target, True)) as output_stream:
        for part_path in pieces:
            source_fs, source = _resolve(spark, part_path)
            with closing(source_fs.open(source)) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )
