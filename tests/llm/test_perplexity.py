"""Test the sharded Kneser-Ney model against the reference, and the filter on held-out labels."""

import pytest
from tokenizers import Tokenizer

from cargolake.llm import jobs
from cargolake.llm.perplexity.kneser_ney import estimate_discounts, train_kneser_ney
from cargolake.llm.perplexity.ngrams import LOOP_WINDOW_TOKENS
from cargolake.llm.perplexity.scoring import compute_perplexities, with_keep_flag
from cargolake.llm.support.vocabularies import (
    WORD_BPE_FILE,
    WordTokenizer,
    get_tokenizer_path,
)
from cargolake.sources.literals import literal_table
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_docs,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.fixtures import session_settings

SCORED_SCHEMA = "doc_id bigint, lang string, perplexity double, loop_share double"


def loop_share(ids):
    padded = ["start", "start", *ids, "end"]
    trigrams = list(zip(padded, padded[1:], padded[2:]))
    is_repeat = [
        gram in trigrams[max(i - LOOP_WINDOW_TOKENS, 0) : i]
        for i, gram in enumerate(trigrams)
    ]
    return sum(is_repeat) / len(trigrams)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return WordTokenizer(spark, get_tokenizer_path(WORD_BPE_FILE))


def test_perplexities_match_reference_model(spark, tokenizer, sample_texts):
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    training_texts = [*list(sample_texts.values())[:60], None, "a"]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, sample_texts[n], "en", "web") for n in range(50, 70)),
    ]
    reference = plain.KneserNey(
        [hf_tokenizer.encode(text or "").ids for text in training_texts], tokenizer.size
    )
    context = tuple(hf_tokenizer.encode(training_texts[0]).ids[:2])
    next_tokens = [*range(tokenizer.size), "end"]
    assert sum(
        reference.probability((*context, token)) for token in next_tokens
    ) == pytest.approx(1)

    model = train_kneser_ney(make_numbered_docs(spark, training_texts), tokenizer)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        actual = compute_perplexities(
            with_conflicting_columns(table(spark, rows)), model, passes=2
        ).collect()
    encoded = [
        (doc_id, hf_tokenizer.encode(text or "").ids) for doc_id, text, *_ in rows
    ]
    assert len(actual) == len(rows)
    assert {
        (row.doc_id, row.n_tokens): row.perplexity for row in actual
    } == pytest.approx(
        {(doc_id, len(ids)): reference.perplexity(ids) for doc_id, ids in encoded},
        rel=1e-5,
    )
    assert {
        (row.doc_id, row.n_tokens): row.loop_share for row in actual
    } == pytest.approx({(doc_id, len(ids)): loop_share(ids) for doc_id, ids in encoded})


def test_rejects_repetitive_text_despite_low_perplexity_but_keeps_long_text(
    spark, tokenizer
):
    model = train_kneser_ney(
        make_numbered_docs(spark, [generate_text(0, 200), "buy now buy now"]), tokenizer
    )
    texts = ["buy now " * 100, generate_text(1, 30_000), *["buy now"] * 6]
    scored = compute_perplexities(make_numbered_docs(spark, texts), model, passes=1)
    repetitive, *others = sorted(with_keep_flag(scored, quantile=1).collect())
    assert repetitive.perplexity < others[0].perplexity and not repetitive.keep
    assert all(row.keep for row in others)


def test_empty_training_set_yields_uniform_distribution(spark, tokenizer, no_docs):
    model = train_kneser_ney(no_docs, tokenizer)
    scored = compute_perplexities(
        make_numbered_docs(spark, ["some text"]), model, passes=1
    )
    assert scored.first().perplexity == pytest.approx(tokenizer.size + 1, rel=1e-5)
    assert (
        with_keep_flag(compute_perplexities(no_docs, model, passes=1)).collect() == []
    )


def test_discounts_fall_back_when_they_cannot_be_estimated():
    assert estimate_discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 60, 2: 1, 3: 50, 4: 5})
        == (0.5, 1.0, 1.5)
    )


def test_computes_exact_cutoff_per_language(spark, without_broadcasts):
    perplexities = {"en": range(1, 1001), "de": [5, 7, 7, 7, 9], None: [3]}
    rows = [
        (None, lang, float(value), 0.0)
        for lang in perplexities
        for value in perplexities[lang]
    ]
    scored = literal_table(spark, SCORED_SCHEMA, rows)
    retained_counts = (
        with_keep_flag(scored, 0.4).filter("keep").groupBy("lang", "cutoff").count()
    )
    assert set(map(tuple, retained_counts.collect())) == {
        ("en", 400, 400),
        ("de", 7, 4),
        (None, 3, 1),
    }


def test_filter_separates_low_and_high_quality_held_out_docs(spark, sample_data):
    corpus_dir = sample_data("sf0.01")
    scored = jobs.quality_scores(spark, corpus_dir).filter("held_out")
    labelled = scored.join(jobs.read_table(spark, corpus_dir, "labels"), "doc_id")
    predictions = labelled.selectExpr("quality", "int(keep)")
    retention_rates = dict(predictions.groupBy("quality").avg("keep").collect())
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.2
