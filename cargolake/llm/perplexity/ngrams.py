"""Bit-packed token n-grams and delta compression for sorted integer arrays."""

import numpy as np
import pyarrow as pa
import zstandard

from cargolake.llm.support import ragged

NGRAM_ORDER = 3

# N-grams use 16 bits per token, with the last token in the low bits. The highest ids are reserved.
TOKEN_BITS = 16
TOKEN_MASK = (1 << TOKEN_BITS) - 1
END = TOKEN_MASK - 2
START = TOKEN_MASK - 1
ANY = TOKEN_MASK

# Maximum period of a repetition loop, equivalent to a few words.
LOOP_WINDOW_TOKENS = 16


def extract_ngrams(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each token and end-of-sequence marker, and their sequence indices."""
    offsets = ragged.list_offsets(token_ids)
    tokens = np.insert(
        token_ids.flatten().to_numpy().astype(np.int64), offsets[1:], END
    )
    lengths = np.diff(offsets) + 1
    ngrams = tokens.copy()
    sequence_starts = ragged.lengths_to_offsets(lengths)[:-1]
    for lag in range(1, NGRAM_ORDER):
        tokens = np.roll(tokens, 1)
        tokens[sequence_starts] = START
        ngrams |= tokens << lag * TOKEN_BITS
    return ngrams, ragged.parent_indices(lengths)


def detect_loops(ngrams: np.ndarray) -> np.ndarray:
    """Flag each n-gram that matches one of the previous ``LOOP_WINDOW_TOKENS`` n-grams."""
    is_repeat = np.zeros(len(ngrams), bool)
    for period in range(1, LOOP_WINDOW_TOKENS + 1):
        is_repeat[period:] |= ngrams[period:] == ngrams[:-period]
    return is_repeat


def pack(sorted_values: np.ndarray) -> bytes:
    """Compress sorted 64-bit integers using delta encoding, byte shuffling and Zstandard."""
    deltas = np.diff(sorted_values.view(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into unsigned 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.cumsum(np.ascontiguousarray(byte_planes.T).view(np.uint64))
