import numpy as np
import pytest

from siftmill.operators import sums
from siftmill.session import create_local_df


@pytest.mark.parametrize("limit", [64, 2**20])
def test_sum_packed_arrays_matches_numpy_with_and_without_chunking(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(sums, "_COLLECTED_BYTES", limit)
    monkeypatch.setattr(sums, "_BYTES_PER_ADDER", limit)
    arrays = np.arange(33, dtype=np.float32).reshape(3, 11)
    packed_df = create_local_df(
        spark, enumerate(map(bytes, arrays)), "n int, numbers binary"
    ).repartitionById(4, "n")
    assert np.array_equal(
        sums.sum_packed_arrays(packed_df, 4, 11, np.float32), arrays.sum(axis=0)
    )
