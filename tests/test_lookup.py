import tracemalloc

import pyarrow as pa

from siftmill.arrays import HashIndex


def test_hash_index_memory_per_word_is_bounded_for_large_vocabulary():
    words = pa.array([f"word{n}" for n in range(300_000)])
    HashIndex(words[:1]).find(words[:1])
    tracemalloc.start()
    try:
        indices = HashIndex(words).find(
            pa.array(["word7", "other", None, "word299999", "word7"])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert indices.tolist() == [7, -1, -1, 299_999, 7] and peak_bytes < 30 * len(words)


def test_hash_index_resolves_collisions():
    assert hash(-1) == hash(-2) and hash(0) == hash(2**61 - 1)
    assert HashIndex(pa.array([-1, 0, -2])).find(
        pa.array([-2, 2**61 - 1, -1])
    ).tolist() == [2, -1, 0]
    assert HashIndex(pa.array([], pa.string())).find(pa.array(["a"])).tolist() == [-1]
