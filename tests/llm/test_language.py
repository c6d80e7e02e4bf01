"""Test the forward algorithm against exhaustive segmentation, and accuracy on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cargolake.llm import jobs
from cargolake.llm.language.identify import train_language_model
from cargolake.llm.language.lattice import PieceTrie
from cargolake.llm.support.vocabularies import SENTENCEPIECE_FILE, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_numbered_docs, table

PIECE_PROBABILITIES = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.15,
    b" a": 0.05,
    b"ab": 0.3,
    b"aba": 0.12,
    b"bb": 0.08,
}
WORDS = [b"a", b"abab", b"", b"bbbababba"]


def segmentations(text):
    if not text:
        yield []
    for piece in PIECE_PROBABILITIES:
        if text.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(text[len(piece) :]))


def chance(pieces):
    return math.prod(map(PIECE_PROBABILITIES.get, pieces))


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    likelihoods = [sum(map(chance, segmentations(b" " + word))) for word in WORDS]
    expected_counts = Counter()
    for word, likelihood in zip(WORDS, likelihoods):
        for pieces in segmentations(b" " + word):
            for piece in pieces:
                expected_counts[piece] += chance(pieces) / likelihood

    lattice = PieceTrie(list(PIECE_PROBABILITIES)).lattice(pa.array(WORDS))
    log_probs = np.log(list(PIECE_PROBABILITIES.values()))
    assert np.exp(lattice.log_likelihoods(log_probs[:, None])).ravel() == pytest.approx(
        likelihoods
    )
    actual_counts = np.bincount(
        lattice.piece, lattice.posteriors(log_probs[lattice.piece])
    )
    assert dict(zip(PIECE_PROBABILITIES, actual_counts)) == pytest.approx(
        dict(expected_counts)
    )


def test_handles_edge_case_rows(odd_docs):
    model = train_language_model(odd_docs, get_tokenizer_path(SENTENCEPIECE_FILE))
    rows = odd_docs.select("text", model.identify("text")).collect()
    assert model.languages == ["de", "en", "fr"] and len(rows) == len(EDGE_CASE_ROWS)
    for text, (lang, score) in rows:
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_long_text_without_spaces_is_not_truncated(spark):
    training_docs = table(
        spark, [(1, "ab" * 50, "xx", "web"), (2, "yz" * 50, "yy", "web")]
    )
    prediction = train_language_model(
        training_docs, get_tokenizer_path(SENTENCEPIECE_FILE), iterations=1
    ).identify("text")
    assert (
        make_numbered_docs(spark, ["ab" * 100_000 + "yz" * 400_000])
        .select(prediction.lang)
        .first()[0]
        == "yy"
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = table(spark, [(1, "same", "yy", "web"), (2, "same", "xx", "web")])
    model = train_language_model(
        docs, get_tokenizer_path(SENTENCEPIECE_FILE), iterations=1
    )
    assert tuple(docs.select(model.identify("text")).first()[0]) == ("xx", 0.5)


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    prediction = train_language_model(
        no_docs, get_tokenizer_path(SENTENCEPIECE_FILE)
    ).identify("text")
    assert tuple(
        make_numbered_docs(spark, ["words"]).select(prediction).first()[0]
    ) == ("und", 0)


def test_held_out_accuracy(spark, sample_data):
    corpus_dir = sample_data("sf0.01")
    predictions = jobs.language_guesses(spark, corpus_dir).filter("held_out")
    labelled = predictions.join(jobs.read_table(spark, corpus_dir), "doc_id")
    assert labelled.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
