import math
from dataclasses import replace

import numpy as np
import pytest

from siftmill.arrays import sum_by_key
from siftmill.operators.joins import BROADCAST_LIMIT_SETTING
from siftmill.session import create_local_df


def unit_vectors(spark, estimator, sentences):
    df = create_local_df(spark, enumerate(sentences), "id int, tokens array<string>")
    return {
        token: np.array(v) / math.hypot(*v)
        for token, _, v in estimator.fit(df, "tokens").collect()
    }


def test_sum_by_key_includes_all_rows_with_duplicate_keys():
    keys = np.array([7, 2, 7, 7, 5])
    rows = np.arange(20.0).reshape(5, 2, 2)
    unique_keys, sums = sum_by_key(keys, rows)
    assert unique_keys.tolist() == [2, 5, 7] and np.array_equal(
        sums, [rows[1], rows[4], rows[0] + rows[2] + rows[3]]
    )
