import gc
import re
import sys
from pathlib import Path

import numpy as np
import pytest

from siftmill import memory
from siftmill.llm import toxicity
from siftmill.llm.deobfuscation import Deobfuscator
from siftmill.llm.repeats import remove_repeats
from siftmill.llm.toxicity import ToxicityModel


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_temporary_arrays_between_kept_ones_go_back_to_the_system():
    def work():
        return [np.ones(8000) for _ in range(2000)][::100]

    memory.release_memory()
    before = resident_megabytes()
    kept = memory.run_and_release_memory(work)
    assert len(kept) == 20 and resident_megabytes() - before < 20


def test_every_step_of_the_search_for_repeats_releases_its_memory(
    spark, monkeypatch, tmp_path
):
    def recording():
        (tmp_path / sys._getframe(1).f_locals["work"].__name__).touch()

    monkeypatch.setattr(memory, "release_memory", recording)
    remove_repeats(
        spark.range(3).selectExpr("id AS doc_id", "sha2('a', 256) AS text")
    ).collect()
    steps = {
        "count_anchors",
        "_join_partition",
        "send_stretches",
        "judge_stretches",
        "cut",
    }
    assert {path.name for path in tmp_path.iterdir()} == steps


def test_no_decoder_outlives_its_task(spark, monkeypatch, tmp_path):
    def recording():
        (tmp_path / "decoders").write_text(
            str(sum(type(each) is Deobfuscator for each in gc.get_objects()))
        )

    monkeypatch.setattr(toxicity, "release_memory", recording)
    model = ToxicityModel(spark.sparkContext.broadcast({"a": 1}), {}, 0.0)
    # The disguised word is made up for the test.
    model.with_scores(spark.range(0, 3, 1, 1).selectExpr("'b4nana' AS text")).collect()
    assert (tmp_path / "decoders").read_text() == "0"
