"""Train per-language subword piece probabilities and use them to identify a text's language.

A text's likelihood in a language is the sum over all its segmentations into pieces (Kudo, "Subword
regularization", 2018). Pieces never span whitespace, so the sum factorizes over words, and both
training and scoring operate on distinct words. Text is lowercased, and runs of more than 1,000
non-whitespace characters are split into several words to bound the lattice size.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, struct

from cargolake.functions.columns import ColumnOrName
from cargolake.llm.language.lattice import Lattice, PieceTrie, read_pieces
from cargolake.llm.support import ragged
from cargolake.llm.support.steps import (
    materialize_and_release_shuffles,
    get_shuffle_partitions,
)
from cargolake.llm.support.words import WordCache, split_words
from cargolake.llm.support.workers import Batches, prepare_workers, distribute_file

UNDETERMINED = "und"

_MAX_WORD_LENGTH = 1000
_WORD = re.compile(rf"\S{{1,{_MAX_WORD_LENGTH}}}", re.ASCII)
_LATTICE_BYTES = 1 << 17
_SCORE_CACHE_SIZE = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language, and log probabilities by piece and language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    pieces_file: str

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of each full text's most likely ``lang`` and its posterior ``score``.

        Ties go to the language that sorts first. Returns ``und`` with a score of 0 if the text is
        null or has no letters, or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))

        @arrow_udf("lang string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_cache = WordCache(
                self._word_scores, _SCORE_CACHE_SIZE // len(self.languages)
            )
            for texts in batches:
                log_joint = self._text_scores(texts, score_cache) + self.log_priors
                posterior = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
                best_lang = pa.array(self.languages).take(log_joint.argmax(axis=1))
                has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
                lang = pc.if_else(has_letter, best_lang, UNDETERMINED)
                score = pc.if_else(has_letter, posterior, 0.0)
                yield pa.StructArray.from_arrays([lang, score], ["lang", "score"])

        return identify_language(text)

    def _text_scores(self, texts: pa.Array, score_cache: WordCache) -> np.ndarray:
        words, offsets = _words(texts)
        scores = (
            score_cache(words.dictionary)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        text_idx = ragged.parent_indices(np.diff(offsets))
        word_idx = words.indices.to_numpy()
        return np.column_stack(
            [np.bincount(text_idx, column[word_idx], len(texts)) for column in scores.T]
        )

    def _word_scores(self, words: pa.Array) -> pa.Array:
        scores = np.zeros((len(words), len(self.languages)))
        for chunk, lattice in _iter_lattices(self.pieces_file, words):
            scores[chunk] = lattice.log_likelihoods(self.log_probabilities)
        scores[pc.binary_length(words).to_numpy() == 0] = 0
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def train_language_model(
    docs: DataFrame, vocabulary_path: str, iterations: int = 3, smoothing: float = 0.1
) -> LanguageModel:
    """Fit piece probabilities to all texts that have a ``lang``, by expectation maximisation (EM).

    The vocabulary is a SentencePiece model, whose own scores are ignored. ``smoothing`` is added
    to every expected count. Only one count per piece and language is collected to the driver.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    pieces_file = distribute_file(spark, Path(vocabulary_path).read_bytes(), ".model")
    examples = docs.select("lang", "text").dropna()
    doc_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    languages = list(doc_counts)

    language_idx = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    word_counts = materialize_and_release_shuffles(
        examples.select(language_idx.alias("language"), "text")
        .mapInArrow(_count_words, "language bigint, word string, n bigint")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
        .repartition(get_shuffle_partitions(docs), "word")
    )
    counts = np.ones((len(read_pieces(vocabulary_path)), len(languages)))
    for _ in range(iterations):
        e_step = partial(
            _compute_expected_counts, pieces_file, np.log(counts / counts.sum(axis=0))
        )
        expected_counts = (
            word_counts.mapInArrow(e_step, "cell bigint, n double")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.full(counts.shape, smoothing)
        counts.flat[expected_counts[0].to_numpy()] += expected_counts[1].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages,
        np.log(priors / priors.sum()),
        np.log(counts / counts.sum(axis=0)),
        pieces_file,
    )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    lowercased = pc.utf8_lower(texts).fill_null("")
    words, offsets = split_words(lowercased)
    if pc.utf8_length(words.dictionary).to_numpy().max(initial=0) <= _MAX_WORD_LENGTH:
        return words, offsets
    return split_words(
        pa.array([" ".join(_WORD.findall(text)) for text in lowercased.to_pylist()])
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            words, _ = _words(texts)
            distinct_words = words.dictionary.cast(pa.string())
            columns = [
                pa.repeat(language, len(distinct_words)),
                distinct_words,
                np.bincount(words.indices),
            ]
            word_counts = pa.record_batch(columns, ["language", "word", "n"])
            yield word_counts.filter(pc.not_equal(distinct_words, ""))


def _compute_expected_counts(
    pieces_file: str, log_probabilities: np.ndarray, batches: Batches
) -> Batches:
    """Run the E-step, yielding expected counts by flat index into the piece-by-language matrix."""
    expected_counts = np.zeros(log_probabilities.size)
    for batch in batches:
        language_idx = batch["language"].to_numpy()
        word_counts = batch["n"].to_numpy()
        for chunk, lattice in _iter_lattices(pieces_file, batch["word"]):
            flat_idx = (
                lattice.piece * log_probabilities.shape[1]
                + language_idx[chunk][lattice.word]
            )
            edge_counts = (
                lattice.posteriors(log_probabilities.ravel()[flat_idx])
                * word_counts[chunk][lattice.word]
            )
            np.add.at(expected_counts, flat_idx, edge_counts)
    nonzero_idx = np.flatnonzero(expected_counts)
    yield pa.record_batch({"cell": nonzero_idx, "n": expected_counts[nonzero_idx]})


def _iter_lattices(
    pieces_file: str, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in ragged.iter_weighted_slices(
        pc.binary_length(words).to_numpy() + 1, _LATTICE_BYTES
    ):
        yield chunk, _load_trie(pieces_file).lattice(words[chunk])


@lru_cache(maxsize=2)
def _load_trie(pieces_file: str) -> PieceTrie:
    return PieceTrie(read_pieces(SparkFiles.get(pieces_file)))
