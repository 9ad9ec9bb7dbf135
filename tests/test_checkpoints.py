from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from siftmill.session import release_checkpoints, materialize, get_shared_folder
from tests.support import collect_sorted_rows, shuffle_files, remaining_shuffle_files


def list_checkpoints(spark):
    get_shared_folder(spark)
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def test_checkpoint_survives_cleanup_of_shuffles_and_upstream_checkpoint(spark):
    files_before = shuffle_files(spark)
    checkpoints_before = list_checkpoints(spark)
    source_df = spark.range(100).repartition(3, "id")
    downstream_df = materialize((upstream_df := materialize(source_df)).repartition(2))
    release_checkpoints(upstream_df)
    assert (
        not remaining_shuffle_files(spark, files_before)
        and len(list_checkpoints(spark) - checkpoints_before) == 1
    )
    assert collect_sorted_rows(downstream_df) == collect_sorted_rows(source_df)
