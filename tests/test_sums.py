import numpy as np

from siftmill.operators.sums import sum_over_partitions
from tests.support import shuffle_files, remaining_shuffle_files


def test_large_arrays_are_summed_before_collecting_to_driver(spark, monkeypatch):
    input_df = spark.range(12, numPartitions=12)
    size = 300_001
    collected_tables = []
    initial_shuffle_files = shuffle_files(spark)
    original_to_arrow = type(input_df).toArrow
    monkeypatch.setattr(
        type(input_df),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    total = sum_over_partitions(
        input_df, lambda batches: next(batches)["id"][0].as_py() * np.arange(size), size
    )
    assert np.array_equal(total, 66 * np.arange(size))
    assert sum(table.nbytes for table in collected_tables) < 1.01 * total.nbytes
    assert not remaining_shuffle_files(spark, initial_shuffle_files)
