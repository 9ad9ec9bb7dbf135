import pytest

from siftmill.llm.blocks import BLOCK_BYTES_SETTING
from siftmill.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_KEY_SETTING


@pytest.fixture
def small_blocks(configure):
    """Reduce the block size so that a few documents span many blocks, as a large corpus would."""
    configure(BLOCK_BYTES_SETTING, 1500)


@pytest.fixture
def nothing_fits(configure, many_slices):
    """Force the code paths for tables that are too large to broadcast and have skewed keys that need salting."""
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure(ROWS_PER_KEY_SETTING, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
