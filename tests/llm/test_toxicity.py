"""Tests for the clause grammar and toxicity training. All insults and threats are made-up test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from cargolake.llm import jobs
from cargolake.llm.support.documents import held_out
from cargolake.llm.toxicity.classifier import THRESHOLD, ToxicityModel
from cargolake.llm.toxicity.grammar import Symbol, clause_grammar, build_transducers
from cargolake.llm.toxicity.training import train_toxicity
from cargolake.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_numbered_docs, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"

TOXIC_TEXTS = [
    "You are such an idiot.",
    "YOU’RE TRASH",
    "I will hurt you",
    "I said you are a loser.",
    "That is not funny, you clown!",
    "He said nothing. You moron.",
    "Du bist ein Trottel.",
    f"{generate_text(1, 20_000)}. You idiot.",
]
NON_TOXIC_TEXTS = [
    "Please take out the trash.",
    "You are not an idiot.",
    "I don't think you are stupid.",
    "I will never hurt you.",
    "We will kill the process.",
    "The review said he was an idiot.",
    'The note read: "Go away. You are an idiot."',
    "An idiotproof design.",
]


def score_texts(spark, model, texts):
    return dict(
        make_numbered_docs(spark, texts).select("text", model.score("text")).collect()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(Symbol)))
def test_composed_grammar_matches_sequential_transducers(symbols):
    outputs, weights = symbols, [1.0] * len(symbols)
    for transducer in build_transducers():
        arcs = list(transducer.run(outputs))
        outputs = [arc.output for arc in arcs]
        weights = [weight * arc.weight for weight, arc in zip(weights, arcs)]
    composed_arcs = list(clause_grammar().run(symbols))
    assert [arc.output for arc in composed_arcs] == outputs
    assert [arc.weight for arc in composed_arcs] == pytest.approx(weights)


def test_classification_uses_clause_context(spark):
    scores = score_texts(spark, ToxicityModel(), TOXIC_TEXTS + NON_TOXIC_TEXTS)
    assert {text for text, score in scores.items() if score >= THRESHOLD} == set(
        TOXIC_TEXTS
    )


def test_score_is_derived_from_clause_weights(spark):
    model = ToxicityModel(
        {"zorp": 0.5, "blemish": 0}, {"blem": 1}, coefficients=(0, 1, 0)
    )
    docs_df = make_numbered_docs(
        spark, ["A blem, a blemish. You zorp! Bye\nnot a blemmer"]
    )
    clauses, score = docs_df.select(
        model.analyse("text").clauses, model.score("text")
    ).first()
    assert dict(clauses) == {"you zorp": 1.5, "not a blemmer": 0.05}
    assert score == pytest.approx(1.55 / 2.55)


def test_training_learns_new_insults_and_downweights_false_positives(spark):
    toxic = [f"{generate_text(n, 30)} zorp" for n in range(12)] + [
        f"{generate_text(0, 5)} bystander zorp"
    ] * 8
    clean = [f"{generate_text(n, 30)} cretin" for n in range(100, 300)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels += [(0, 0), (1, None), (None, 1)]
    model = train_toxicity(
        make_numbered_docs(spark, toxic + clean),
        literal_table(spark, LABEL_SCHEMA, labels),
    )
    scores = score_texts(
        spark, model, ["a zorp", "not a zorp", "a cretin", "a bystander", "an idiot"]
    )
    assert {text for text, score in scores.items() if score >= THRESHOLD} == {
        "a zorp",
        "an idiot",
    }


def test_training_learns_shared_stem_of_rare_insults(spark):
    texts = [f"{generate_text(n, 30)} zorp{'abcdefghia'[n]}" for n in range(10)]
    texts += [generate_text(n, 30) for n in range(100, 200)]
    labels_df = literal_table(
        spark, LABEL_SCHEMA, [(n, int(n < 10)) for n in range(len(texts))]
    )
    model = train_toxicity(make_numbered_docs(spark, texts), labels_df)
    assert score_texts(spark, model, ["zorpiest"])["zorpiest"] >= THRESHOLD


def test_training_learns_hundreds_of_stems(spark):
    stems = [f"z{n:03}" for n in range(300)]
    texts = [
        f"w{n} {stem}{suffix}"
        for stem in stems
        for n, suffix in enumerate("abcdefghijka")
    ]
    toxic_count = len(texts)
    texts = texts + ["harmless"] * 10 * len(texts)
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"int(id < {toxic_count}) AS toxic"
    )
    model = train_toxicity(make_numbered_docs(spark, texts), labels_df)
    assert set(model.stems) == set(stems)
    assert all(model.insults[f"{stem}b"] > 0.5 for stem in stems)


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 0)], [(n, 0) for n in range(30)]])
def test_handles_edge_case_rows_and_labels(spark, odd_docs, labels):
    model = train_toxicity(odd_docs, literal_table(spark, LABEL_SCHEMA, labels))
    assert [row[0] for row in odd_docs.select(model.score("text")).collect()] == [
        0
    ] * len(EDGE_CASE_ROWS)


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    corpus_dir = sample_data("sf0.001")
    jobs.read_table(spark, corpus_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = jobs.read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    models = [
        jobs.train_corpus_toxicity_model(spark, str(path))
        for path in (corpus_dir, tmp_path)
    ]
    assert models[0] == models[1]


def test_held_out_accuracy(spark, sample_data):
    corpus_dir = sample_data("sf0.1")
    predictions_df = jobs.toxicity_scores(spark, corpus_dir).filter("held_out")
    labelled_df = predictions_df.join(
        jobs.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    # Exclude low-quality toxic documents: they keep the label even when no abusive words remain.
    evaluation_df = labelled_df.filter("toxic = 0 OR quality = 1")
    positive_rates = dict(evaluation_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.01
