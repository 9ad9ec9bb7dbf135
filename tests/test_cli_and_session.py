from types import SimpleNamespace

import pytest

from siftmill import cli
from siftmill.session import materialize, get_shared_folder, repartition_small_scan


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoints_are_reliable(spark):
    lineage = materialize(spark.range(5)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
