"""A byte-level BPE vocabulary: exact encoding of words to token ids, and decoding to text."""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from cargolake.llm.bpe.pretokens import WordSplitter
from cargolake.llm.support import ragged

# Vectorized merging takes one iteration per byte, so it is inefficient for longer words.
_MAX_VECTORIZED_BYTES = 128


class Vocabulary:
    """The tokens and merge rules of a ``tokenizers`` JSON file.

    Raises ``ValueError`` if the file uses features beyond plain byte-level BPE, such as a
    normalizer. Truncation and padding settings are ignored.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(config, path)
        model = config["model"]
        alphabet = _build_byte_alphabet()
        vocab = model["vocab"]
        added_tokens = config["added_tokens"]
        self._special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        self.splitter = WordSplitter(self._special)

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._special.items()}
        self.size = max(id_to_bytes) + 1
        # ``self.size`` is a sentinel id: it decodes to empty bytes and is never merged.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)]
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(rules)
        }
        self._products = np.array(
            [vocab[left + right] for left, right in rules], np.int32
        )
        self._no_rule = len(rules)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks], np.int64
        )
        self._pair_ranks = np.array([*self._ranks.values(), self._no_rule], np.int32)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode words to token ids, merging the lowest-rank pair first (leftmost on ties)."""
        data, offsets = ragged.to_bytes(words)
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        for token, token_id in self._special.items():
            for word_idx in np.flatnonzero(lengths == len(token)).tolist():
                if data[offsets[word_idx] : offsets[word_idx + 1]].tobytes() == token:
                    symbols[offsets[word_idx]], lengths[word_idx] = token_id, 1
        long_word_indices = np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES).tolist()
        self._merge_in_lockstep(symbols, offsets, lengths)
        for word_idx in long_word_indices:
            merged = self._merge_with_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            symbols[offsets[word_idx] : offsets[word_idx] + len(merged)] = merged
            lengths[word_idx] = len(merged)
        token_ids = symbols[ragged.concat_ranges(offsets[:-1], lengths)]
        return ragged.to_lists(token_ids, ragged.lengths_to_offsets(lengths))

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode id lists to text. Unknown and null ids are skipped; bad UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        safe_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size
        )
        data, offsets = ragged.to_bytes(self._spellings.take(safe_ids))
        texts = ragged.from_bytes(data, offsets[ragged.list_offsets(ids)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges to the short words, in place.

        Words of equal length form the rows of a matrix, padded on both sides. Each iteration
        applies one merge per row, removing a column; words of the new length are then appended.
        """
        max_width = min(int(lengths.max(initial=0)), _MAX_VECTORIZED_BYTES)
        active_idx = np.empty(0, np.int64)
        rows = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_idx = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_idx), width + 2), self.size, np.int32)
            new_rows[:, 1:-1] = symbols[offsets[new_idx, None] + np.arange(width)]
            new_ranks = np.full((len(new_idx), width + 1), self._no_rule, np.int32)
            new_ranks[:, 1:-1] = self._rank(new_rows[:, 1:-2], new_rows[:, 2:-1])
            active_idx = np.concatenate([active_idx, new_idx])
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, new_ranks])

            done = ranks.min(axis=1) == self._no_rule
            symbols[offsets[active_idx[done], None] + np.arange(width)] = rows[
                done, 1:-1
            ]
            lengths[active_idx[done]] = width
            active_idx = active_idx[~done]
            rows, ranks = self._merge_once(rows[~done], ranks[~done])

    def _merge_once(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.arange(len(rows))
        pos = ranks.argmin(axis=1)
        merged_ids = self._products[ranks[row_idx, pos]]
        ranks[row_idx, pos - 1] = self._rank(rows[row_idx, pos - 1], merged_ids)
        ranks[row_idx, pos + 1] = self._rank(merged_ids, rows[row_idx, pos + 2])
        rows[row_idx, pos + 1] = merged_ids
        return _drop_column_per_row(rows, pos), _drop_column_per_row(ranks, pos)

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word in O(n log n), using a heap and a linked list."""
        sentinel = self.size
        symbols = [sentinel, *symbols, sentinel]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        ranks = map(self._ranks.get, zip(symbols, symbols[1:]))
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if self._ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = int(self._products[rank]), sentinel
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pair_start in (prev_pos[left], left):
                rank = self._ranks.get(
                    (symbols[pair_start], symbols[next_pos[pair_start]])
                )
                if rank is not None:
                    heapq.heappush(heap, (rank, pair_start))
        return [symbol for symbol in symbols if symbol != sentinel]


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    height, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(height, width - 1)


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
