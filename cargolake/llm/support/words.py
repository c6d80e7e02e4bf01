"""Word splitting, shingle hashing and per-word caching. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from cargolake.llm.support.ragged import list_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Match the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
SHINGLE_SEED = 42


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into a flat, dictionary-encoded word array and per-text offsets.

    Leading or trailing whitespace produces an empty word.
    """
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    return words.flatten().dictionary_encode(), list_offsets(words)


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the unsigned XXH64 hashes of each text's space-joined word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words counts as one
    shingle, and a text with no words has none.
    """
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        words = text.lower().split()
        shifted = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        yield np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )


class WordCache:
    """Caches the results of ``compute`` for up to ``capacity`` words in compact Arrow arrays.

    On overflow, the least frequently used entries are evicted down to half the capacity. Eviction
    costs recomputation time but never changes a result.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)
        self._uses = np.empty(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. ``words`` must be distinct."""
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.take(misses))
        self._uses[cache_idx] += 1
        values = self._values.take(cache_idx)
        if len(self._words) > self._capacity:
            self._forget()
        # Arrow's pool would otherwise retain the memory of the arrays that were just replaced.
        pa.default_memory_pool().release_unused()
        return values

    def _remember(self, words: pa.Array) -> None:
        self._values = pa.concat_arrays([self._values, self._compute(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int32)])

    def _forget(self) -> None:
        target_size = self._capacity // 2
        retained_idx = np.sort(np.argpartition(-self._uses, target_size)[:target_size])
        self._words, self._values = self._words.take(retained_idx), self._values.take(
            retained_idx
        )
        self._uses = self._uses[retained_idx]
