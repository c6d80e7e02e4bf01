"""Tests for the array helpers shared by the operators."""

import pyarrow as pa
import pyarrow.compute as pc

from cargolake.llm.support import ragged
from cargolake.llm.support.words import WordCache


def test_full_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, capacity=4)
    for size in range(1, 20):
        assert cache(
            pa.array(["x" * size, "often"], pa.large_string())
        ).to_pylist() == [size, 5]
    assert cache_misses.count("often") == 1


def test_groups_are_not_split_between_batches():
    batches = (pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2, 2], [3]))
    rebatched = [
        batch["key"].to_pylist() for batch in ragged.rebatch_by_group(batches, "key")
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 2], [3]]


def test_to_bytes_respects_slice_bounds():
    data, offsets = ragged.to_bytes(pa.array(["skip", "é", None, "b", "skip"])[1:4])
    assert (data.tobytes(), offsets.tolist()) == ("éb".encode(), [0, 2, 2, 3])
