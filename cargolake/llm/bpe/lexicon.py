"""A minimal acyclic finite-state transducer (FST) that maps words to token ids.

Each id is emitted on the earliest arc that determines it, and equivalent states are then merged
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
Words therefore share suffixes as well as prefixes.

The FST is stored as an Arrow file with one row per arc. The file is memory-mapped, so all workers
on a machine share one copy.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from cargolake.llm.support import ragged

# An arc's label is a byte or the end-of-word marker. Its key is ``state * _LABELS + label``.
_END_OF_WORD, _LABELS = 256, 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)

Entry = tuple[bytes, tuple[int, ...]]
Arc = tuple[int, int, tuple[int, ...]]


def compile_lexicon(ids_by_word: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile the given words, plus the empty word, into a serialized lexicon."""
    states: dict[tuple[Arc, ...], int] = {(): 0}

    def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
        """Return the state for ``entries`` after ``depth`` input bytes and ``n_emitted`` ids."""
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            child_entries = list(group)
            common_ids = commonprefix([ids for _, ids in child_entries])
            target = (
                build_state(child_entries, depth + 1, len(common_ids)) if byte else 0
            )
            arcs.append(
                (byte[0] if byte else _END_OF_WORD, target, common_ids[n_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(
        sorted((word, tuple(ids)) for word, ids in {**ids_by_word, b"": ()}.items()),
        0,
        0,
    )
    rows = [
        (state * _LABELS + label, target, output)
        for arcs, state in states.items()
        for label, target, output in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write(pa.record_batch(list(zip(*rows)), _ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A memory-mapped lexicon file."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy(zero_copy_only=True)
        self._targets = arcs["target"].to_numpy(zero_copy_only=True)
        self._outputs = arcs["output"]
        self.states = int(self._keys[-1]) // _LABELS + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and their token ids, using a vectorized traversal."""
        data, offsets = ragged.to_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        path_lengths = np.diff(offsets) + 1
        path_arcs = np.zeros(len(labels), np.int32)
        in_lexicon = np.zeros(len(words), bool)

        word_idx = np.arange(len(words))
        pos = ragged.lengths_to_offsets(path_lengths)[:-1]
        state = np.full(len(words), self.states - 1)
        while len(word_idx):
            key = state.astype(np.int64) * _LABELS + labels[pos]
            path_arcs[pos] = arc = np.searchsorted(self._keys[:-1], key)
            matched = self._keys[arc] == key
            at_end = labels[pos] == _END_OF_WORD
            in_lexicon[word_idx[matched & at_end]] = True
            active = matched & ~at_end
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = self._targets[arc[active]]

        outputs = self._outputs.take(path_arcs[np.repeat(in_lexicon, path_lengths)])
        return in_lexicon, ragged.concat_lists(
            outputs, ragged.lengths_to_offsets(path_lengths[in_lexicon])
        )
