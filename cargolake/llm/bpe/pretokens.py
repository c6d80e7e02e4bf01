r"""Pre-tokenization: split texts into the words within which byte-level BPE merges apply.

Word boundaries match those of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed from character classes, vectorized over a whole batch.
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from cargolake.llm.support import ragged

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}


class WordSplitter:
    """Splits texts into words, always treating a special token as a word of its own."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._classify(np.arange(128))

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return a flat array of all words and each text's offsets into it."""
        data, offsets = ragged.to_bytes(texts)
        special_starts, special_ends = self._find_special(data, offsets)
        # Words never span a hard boundary. Padding past the end avoids a bounds check.
        is_hard_boundary = np.zeros(len(data) + 3, bool)
        is_hard_boundary[len(data) :] = is_hard_boundary[offsets] = is_hard_boundary[
            special_starts
        ] = is_hard_boundary[special_ends] = True
        classes = self._byte_classes(data)
        split_mask = is_hard_boundary.copy()
        split_mask[1 : len(data)] |= classes[1:] != classes[:-1]
        _split_before_last_whitespace(split_mask, is_hard_boundary, data, classes)
        _split_contractions(split_mask, is_hard_boundary, data)
        split_mask[
            ragged.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        word_offsets = np.flatnonzero(split_mask[: len(data) + 1])
        return ragged.from_bytes(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _find_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = [
            match.span()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            for match in self._special.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the UTF-8 character that each byte belongs to."""
        classes = self._classes[:256][data]
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii_idx]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_idx] = self._classify(code_points)[
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            self._classes[code_point] = _classify_character(chr(code_point))
        return self._classes[code_points]


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in _CHAR_CLASS_EXAMPLES.items():
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _split_before_last_whitespace(
    split_mask: np.ndarray,
    is_hard_boundary: np.ndarray,
    data: np.ndarray,
    classes: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach it to the word if U+0020."""
    is_space = classes == _SPACE
    word_starts = (
        np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1 : len(data)])
        + 1
    )
    last_space_pos = word_starts - 1
    split_mask[word_starts[data[last_space_pos] == ord(" ")]] = False
    for _ in range(2):
        last_space_pos -= data[last_space_pos] & 0xC0 == 0x80
    split_mask[last_space_pos] = True


def _split_contractions(
    split_mask: np.ndarray, is_hard_boundary: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[split_mask[apostrophes]]
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        split_mask[matches + 1] = False
        split_mask[matches + len(contraction)] = True
