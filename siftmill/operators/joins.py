"""Join helpers with broadcast size checks and salting for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from siftmill.functions.literals import quoted
from siftmill.session import materialize

BROADCAST_LIMIT_SETTING = "spark.siftmill.broadcastLimitBytes"
ROWS_PER_KEY_SETTING = "spark.siftmill.joinRowsPerKey"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
DEFAULT_ROWS_PER_KEY = 100_000
MAX_HOT_KEYS = 100_000
_PARTS_PER_PARTITION = 8


def _estimate_field_bytes(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        payload = f"octet_length({name})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload = f"8L * array_size({name})"
    elif isinstance(data_type, NumericType):
        return "8L"
    else:
        payload = f"octet_length(CAST({name} AS STRING))"
    return f"16L + coalesce({payload}, 0)"


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def require_broadcastable(spark: SparkSession, n_bytes: int, description: str) -> None:
    """Raise unless something that every task needs whole is within ``spark.siftmill.broadcastLimitBytes``."""
    if n_bytes > _get_broadcast_limit(spark):
        raise ValueError(
            f"every task needs {description}, but {n_bytes} bytes exceed {BROADCAST_LIMIT_SETTING}"
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``table`` and tell whether it is within ``spark.siftmill.broadcastLimitBytes``."""
    row_bytes = " + ".join(_estimate_field_bytes(field) for field in df.schema)
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
        0
    ] <= _get_broadcast_limit(df.sparkSession)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str = "left",
    bound: str | None = None,
) -> DataFrame:
    """Shuffle-join ``fact_df`` to ``lookup_df``, salting skewed keys. ``key`` must be unique in ``lookup_df``.

    Keys with more than ``spark.siftmill.joinRowsPerKey`` fact rows, including null, are salted with a hash of
    ``row_key``, and only their lookup rows are replicated. The result is the same as an unsalted join.
    ``how`` must be ``left`` or ``inner``. To skip counting the fact rows, set ``bound`` to a lookup column holding
    an upper bound on the fact rows per key. This requires ``lookup_df`` to contain every key in ``fact_df``.
    """
    spark = fact_df.sparkSession
    rows_per_key = int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))
    max_salts = _PARTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = fact_df.groupBy(col(key).alias("_hot_key")).count()
    if bound:
        key_counts = lookup_df.select(key, bound).toDF(*key_counts.columns)
    skewed_counts = (
        key_counts.filter(col("count") > rows_per_key)
        .sort(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = skewed_counts.selectExpr(
        "_hot_key", f"least(ceil(count / {rows_per_key}), {max_salts}) AS _parts"
    )
    hot_keys = broadcast(materialize(salt_counts))
    if hot_keys.isEmpty():
        return fact_df.join(lookup_df, key, how)

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left").fillna(
            1, ["_parts"]
        )

    salted_df = add_salt_count(fact_df).select(
        *fact_df.columns, pmod(xxhash64(*row_key), col("_parts")).alias("_salt")
    )
    salts = explode(sequence(lit(0), col("_parts") - 1)).alias("_salt")
    return salted_df.join(
        add_salt_count(lookup_df).select(*lookup_df.columns, salts), [key, "_salt"], how
    ).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with a unique ``key``, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), key, how)
    return salted_join(fact_df, lookup_df, key, row_key, how)


def attach_labels(df: DataFrame, labels_df: DataFrame, key: str) -> DataFrame:
    """Inner-join rows to their labels on ``key``, which must be unique on both sides."""
    return df.join(labels_df, key)


def match_counts(df: DataFrame, labels_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting the matched keys and each side's unmatched keys. Only the join key is read."""
    joined_df = df.select(key, lit(1).alias("row")).join(
        labels_df.select(key, lit(1).alias("label")), key, "full"
    )
    return joined_df.agg(
        count(col("row") + col("label")).alias("n_matched"),
        count_if(col("label").isNull()).alias("n_unmatched_rows"),
        count_if(col("row").isNull()).alias("n_unmatched_labels"),
    )
