"""Java UDFs and partition functions, for using JVM libraries and for inner loops that are slow in numpy."""

from __future__ import annotations

import io
import threading
import zipfile
from contextlib import AbstractContextManager
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_udf

from siftmill.session import new_temp_path
from siftmill.sources import files

_JARS_SETTING = "spark.siftmill.jars"


def call_java_udf(
    spark: SparkSession, name: str, result_type: str, *arguments: Column
) -> Column:
    """Call the UDF defined in ``<name>.java`` in this package.

    The first call in a session compiles it with Spark's bundled Janino compiler and distributes the jar to the
    executors through the shared folder, so no build step or cluster installation is needed.
    """
    udf_name = f"siftmill_{name.lower()}"
    with _get_compile_lock(spark):
        if not spark.conf.get(f"{_JARS_SETTING}.{name}", None):
            # ``registerJavaFunction`` needs generic type signatures, which Janino does not emit.
            java_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                result_type
            )
            spark._jsparkSession.udf().register(
                udf_name, _new_instance(spark, name), java_type
            )
    return call_udf(udf_name, *arguments)


def java_map_partitions(
    df: DataFrame, name: str, settings: bytes, schema: str
) -> DataFrame:
    """Apply the function in ``<name>.java`` to each partition, configured with little-endian ``settings``."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    func = _new_instance(spark, name)
    byte_order = getattr(jvm, "java.nio.ByteOrder").LITTLE_ENDIAN
    func.configure(getattr(jvm, "java.nio.ByteBuffer").wrap(settings).order(byte_order))
    java_schema = getattr(jvm, "org.apache.spark.sql.types.StructType").fromDDL(schema)
    return DataFrame(
        df._jdf.mapPartitions(
            func, getattr(jvm, "org.apache.spark.sql.Encoders").row(java_schema)
        ),
        spark,
    )


def has_vector_module(spark: SparkSession) -> bool:
    """Return whether the JDK Vector API (SIMD) is available to Java functions."""
    return (
        spark._jvm.java.lang.ModuleLayer.boot()
        .findModule("jdk.incubator.vector")
        .isPresent()
    )


def heap_per_task(spark: SparkSession) -> float:
    """Return the executor heap size per core, in bytes."""
    sc = spark.sparkContext
    scala_sc = spark.sparkContext._jsc.sc()
    if scala_sc.isLocal():
        return (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
            / sc.defaultParallelism
        )
    n_executors = max(scala_sc.getExecutorMemoryStatus().size() - 1, 1)
    return scala_sc.executorMemory() * 2**20 * n_executors / sc.defaultParallelism


def _get_compile_lock(spark: SparkSession) -> AbstractContextManager:
    """Return the compilation lock. It is stored on the SparkContext because this module's globals may be pickled."""
    return vars(spark.sparkContext).setdefault("_siftmill_java_lock", threading.RLock())


def _new_instance(spark: SparkSession, name: str) -> JavaObject:
    with _get_compile_lock(spark):
        if not spark.conf.get(conf_key := f"{_JARS_SETTING}.{name}", None):
            jar_path = f"{new_temp_path(spark, name)}.jar"
            files.write_bytes(spark, jar_path, _compile_jar(spark, name))
            spark.sql(f'ADD JAR "{jar_path}"')
            spark.conf.set(conf_key, jar_path)
    return (
        spark._jsparkSession.sharedState()
        .jarClassLoader()
        .loadClass(f"siftmill.{name}")
        .newInstance()
    )


def _compile_jar(spark: SparkSession, name: str) -> bytes:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath(f"{name}.java").read_text())
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        jar.writestr(
            f"siftmill/{name}.class", bytes(compiler.getBytecodes()[f"siftmill.{name}"])
        )
    return buffer.getvalue()
