"""Public tokenizer files, and encoding with the ``tokenizers`` library, cached per distinct word."""

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cargolake.functions.columns import ColumnOrName
from cargolake.llm.support import ragged
from cargolake.llm.support.words import WordCache, split_words
from cargolake.llm.support.workers import prepare_workers, distribute_file

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

_WORD_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 64
_PROBE_TEXT = " It's  42,\tsaid one. Then\n\ntwo "


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


class WordTokenizer:
    """Wraps a tokenizer that drops whitespace and splits off punctuation as a column function.

    A text's token ids are the concatenated ids of its words, so each worker can encode a word once
    and cache the result. Tokenizers that do not encode words independently are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = _load_tokenizer(path)
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if _WordEncoder(tokenizer).encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            expected_ids
        ]:
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )
        prepare_workers(spark)
        self.size: int = tokenizer.get_vocab_size()
        self._file = distribute_file(spark, Path(path).read_bytes(), ".json")

    def encode(self, text: ColumnOrName) -> Column:
        """Encode each text as token ids, adding no special tokens. Null text gives an empty array."""

        @arrow_udf("array<int>")
        def word_ids(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts)

        return word_ids(text)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array like :meth:`encode`, for use inside a Spark task."""
        return _get_worker_encoder(SparkFiles.get(self._file)).encode(texts)


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        word_end_ids = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix or ())
        ]
        self._ends_word = (
            np.bincount(word_end_ids, minlength=tokenizer.get_vocab_size()) > 0
        )
        self._memo = WordCache(self._ask_library, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(_separate_punctuation(texts))
        return ragged.concat_lists(
            self._memo(words.dictionary).take(words.indices), offsets
        )

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        strings = words.to_numpy(zero_copy_only=False)
        encoded = self._in_lines(strings[is_alpha]), self._one_by_one(
            strings[~is_alpha]
        )
        return ragged.interleave(is_alpha, *encoded)

    def _in_lines(self, words: Sequence[str]) -> pa.ListArray:
        """Encode alphabetic words as space-joined lines, which is faster than one at a time.

        Each such word has exactly one end-of-word token, which marks where to split the ids.
        """
        starts = range(0, len(words), _ENCODE_BATCH_SIZE)
        lines = [
            " ".join(words[start : start + _ENCODE_BATCH_SIZE]) for start in starts
        ]
        token_ids = self._one_by_one(lines).flatten().to_numpy()
        ends = np.flatnonzero(self._ends_word[token_ids]) + 1
        if len(ends) != len(words):
            return self._one_by_one(words)
        return ragged.to_lists(token_ids, np.append(0, ends))

    def _one_by_one(self, texts: Sequence[str]) -> pa.ListArray:
        token_ids, lengths = array("i"), []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = list(texts[start : start + _ENCODE_BATCH_SIZE])
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids.extend(encoding.ids)
                lengths.append(len(encoding))
        return ragged.to_lists(
            np.array(token_ids, np.int32), ragged.lengths_to_offsets(lengths)
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows a-z, to reduce distinct words."""
    data, offsets = ragged.to_bytes(texts)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    spaced = np.insert(data, punct_idx, ord(" "))
    return ragged.from_bytes(spaced, offsets + np.searchsorted(punct_idx, offsets))


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_worker_encoder(path: str) -> _WordEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(_load_tokenizer(path))
