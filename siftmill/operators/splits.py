"""Reproducible splits and shuffles.

Rows are ordered by a hash of the seed and their unique key, so results are independent of partitioning and
input order, and are deterministic across task retries.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from siftmill.operators.ordering import add_row_number
from siftmill.session import run_in_parallel

MAX_CLASSES = 1000
_HASH_BITS = 64
_BITS_PER_PASS = 10
_ROWS_TO_SORT = 200_000


def seeded_hash(key: str, *seeds: int) -> Column:
    """Return a deterministic 64-bit hash of the seeds and the row's key."""
    return xxhash64(*(lit(seed).cast("bigint") for seed in seeds), key)


def _to_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def allocate_class_quotas(
    class_sizes: Mapping[Hashable, int], share: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(share * n_rows)`` rows across classes by largest remainder. Ties go to the smaller label."""
    n_rows = sum(class_sizes.values())
    if not n_rows:
        return dict.fromkeys(class_sizes, 0)
    sample_size = math.ceil(n_rows * _to_fraction(share))
    quotas = {
        label: sample_size * size // n_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (
            -(sample_size * class_sizes[label] % n_rows),
            label is None,
            label,
        ),
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass(frozen=True)
class _SplitBoundary:
    """The last row of a split within a class, at 1-based ``rank`` among the ``size`` rows with hash ``prefix``."""

    split: str
    label: Hashable
    rank: int
    prefix: int = 0
    size: int = 0

    def narrowed(self, buckets: list[tuple[int, int]]) -> _SplitBoundary:
        """Return this boundary relative to the bucket containing it, given sorted ``(prefix, size)`` buckets."""
        cumulative_sizes = list(accumulate(size for _, size in buckets))
        index = bisect_left(cumulative_sizes, self.rank)
        prefix, size = buckets[index]
        return replace(
            self,
            rank=self.rank - (cumulative_sizes[index] - size),
            prefix=prefix,
            size=size,
        )


def _bucket_sizes(
    hashed_df: DataFrame, shift: int
) -> dict[Hashable, list[tuple[int, int]]]:
    max_buckets = 2 * MAX_CLASSES << _BITS_PER_PASS
    counts = hashed_df.groupBy(
        "label", shiftright("hash", shift).alias("prefix")
    ).count()
    buckets = defaultdict(list)
    for label, prefix, size in counts.limit(max_buckets + 1).collect():
        buckets[label].append((prefix, size))
    if len(buckets) > MAX_CLASSES:
        raise ValueError(f"cannot stratify by more than {MAX_CLASSES} classes")
    return {label: sorted(sizes) for label, sizes in buckets.items()}


def _find_boundary_rows(
    hashed_df: DataFrame, cuts: list[_SplitBoundary], shift: int
) -> list[tuple[int, Hashable]]:
    """Find each boundary's ``(hash, key)``, refining hash prefixes until the candidates fit on the driver."""

    def filter_candidates() -> DataFrame:
        prefix = shiftright("hash", shift)
        return hashed_df.filter(
            reduce(
                or_,
                (col("label").eqNullSafe(c.label) & (prefix == c.prefix) for c in cuts),
            )
        )

    while sum(cut.size for cut in cuts) > _ROWS_TO_SORT:
        if shift < _BITS_PER_PASS:
            raise ValueError("the key of a split must be unique")
        buckets = _bucket_sizes(filter_candidates(), shift - _BITS_PER_PASS)
        cuts = [
            cut.narrowed(
                [b for b in buckets[cut.label] if b[0] >> _BITS_PER_PASS == cut.prefix]
            )
            for cut in cuts
        ]
        shift -= _BITS_PER_PASS
    rows_by_bucket = defaultdict(list)
    for label, row_hash, key in filter_candidates().collect() if cuts else []:
        rows_by_bucket[label, row_hash >> shift].append((row_hash, key))
    return [sorted(rows_by_bucket[cut.label, cut.prefix])[cut.rank - 1] for cut in cuts]


def stratified_split(
    df: DataFrame,
    key: str,
    label: str | None,
    test_share: float,
    seed: int,
    val_share: float = 0.0,
) -> DataFrame:
    """Add a ``split`` column assigning exactly ``ceil(test_share * n_rows)`` rows to ``test``, stratified by label.

    ``val_share`` of the remaining rows go to ``val`` by the same rule, and the rest to ``train``. Without a
    ``label`` the split is unstratified. Input rows are not shuffled or ranked: count aggregations over key and
    label find each class's hash thresholds, and rows are then assigned by comparing against them.
    """
    stratum = col(label) if label else lit(0)
    row_hash = seeded_hash(key, seed)
    hashed_df = df.select(
        stratum.alias("label"), row_hash.alias("hash"), col(key).alias("key")
    )
    shift = _HASH_BITS - _BITS_PER_PASS
    buckets = _bucket_sizes(hashed_df, shift)

    class_sizes = {
        value: sum(size for _, size in class_buckets)
        for value, class_buckets in buckets.items()
    }
    test_quotas = allocate_class_quotas(class_sizes, test_share)
    val_quotas = allocate_class_quotas(
        {value: class_sizes[value] - test_quotas[value] for value in class_sizes},
        val_share,
    )
    cuts = [
        _SplitBoundary("test", value, test_quotas[value])
        for value in class_sizes
        if test_quotas[value]
    ]
    cuts += [
        _SplitBoundary("val", value, test_quotas[value] + val_quotas[value])
        for value in class_sizes
        if val_quotas[value]
    ]
    cuts = [cut.narrowed(buckets[cut.label]) for cut in cuts]

    split_exprs = []
    for cut, (last_hash, last_key) in zip(
        cuts, _find_boundary_rows(hashed_df, cuts, shift), strict=True
    ):
        within_boundary = (row_hash < last_hash) | (
            (row_hash == last_hash) & (col(key) <= last_key)
        )
        split_exprs.append(
            when(stratum.eqNullSafe(cut.label) & within_boundary, cut.split)
        )
    return df.withColumn("split", coalesce(*split_exprs, lit("train")))


def hash_split(df: DataFrame, key: str, test_share: float, seed: int) -> DataFrame:
    """Add a ``split`` column with about ``test_share`` of rows in ``test``. Assignment is independent of other rows."""
    n_buckets = 1 << 32
    is_test = pmod(seeded_hash(key, seed), lit(n_buckets)) < int(
        n_buckets * _to_fraction(test_share)
    )
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def grouped_folds(df: DataFrame, group_col: str, n_folds: int, seed: int) -> DataFrame:
    """Add a 0-based ``fold`` column, keeping rows with the same ``group_col`` value (including null) in one fold.

    Folds get roughly equal numbers of groups. No shuffle is needed, so groups can be any size, and assignments
    stay stable as the table grows.
    """
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    return df.withColumn(
        "fold", pmod(seeded_hash(group_col, seed), lit(n_folds)).cast("int")
    )


def shuffle(df: DataFrame, key: str, *seeds: int) -> DataFrame:
    """Add ``place``, a pseudo-random permutation of 1 to n, and sort the rows by it."""
    return add_row_number(df, [seeded_hash(key, *seeds), key], "place")


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one row, overall and within each class."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    numbered_df = add_row_number(df, [label, seeded_hash(key, seed), key], "fold")
    return numbered_df.withColumn("fold", ((col("fold") - 1) % n_folds).cast("int"))


def holdout_split(
    df: DataFrame, key: str, holdout_share: float, val_share: float, seed: int
) -> DataFrame:
    """Shuffle the rows and add ``place`` and ``split`` columns.

    The last ``holdout_share`` go to ``holdout``, the last ``val_share`` of the remainder to ``val``, and the rest
    to ``train``.
    """
    return _split_by_position(shuffle(df, key, seed), holdout_share, val_share)


def validation_split(df: DataFrame, order: str, val_share: float) -> DataFrame:
    """Add a ``split`` column: ``val`` for the last ``val_share`` of rows by ``order`` and ``train`` for the rest."""
    return _split_by_position(add_row_number(df, [order], "place"), 0, val_share).drop(
        "place"
    )


def _split_by_position(
    numbered_df: DataFrame, holdout_share: float, val_share: float
) -> DataFrame:
    n_rows = numbered_df.count()
    val_end = n_rows - math.ceil(n_rows * _to_fraction(holdout_share))
    train_end = math.floor(val_end * (1 - _to_fraction(val_share)))
    row_number = col("place")
    split = (
        when(row_number <= train_end, "train")
        .when(row_number <= val_end, "val")
        .otherwise("holdout")
    )
    return numbered_df.withColumn("split", split)


def epoch_batches(
    df: DataFrame, key: str, batch_size: int, epochs: int, seed: int
) -> DataFrame:
    """Union one reshuffled copy of ``df`` per epoch, in order, adding ``epoch``, ``place`` and ``batch_no``."""
    if batch_size < 1 or epochs < 1:
        raise ValueError("batch_size and epochs must be at least 1")
    shuffled_dfs = run_in_parallel(
        df.sparkSession,
        *(partial(shuffle, df, key, seed, epoch) for epoch in range(epochs)),
    )
    epoch_dfs = (
        shuffled_df.select(lit(epoch).alias("epoch"), "*")
        for epoch, shuffled_df in enumerate(shuffled_dfs)
    )
    batch_no = expr(f"(place - 1) DIV {int(batch_size)}")
    return reduce(lambda left, right: left.union(right), epoch_dfs).withColumn(
        "batch_no", batch_no
    )
