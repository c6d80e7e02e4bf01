"""Tests for the corpus pipeline stages on synthetic documents. The insults are made-up test data."""

from collections import Counter

import pytest

import corpus_pipeline
from cargolake.llm import jobs
from cargolake.llm.bpe.codec import BpeCodec
from cargolake.llm.support.vocabularies import BYTE_BPE_FILE, get_tokenizer_path
from cargolake.sources.files import read_json
from cargolake.sources.literals import literal_table
from tests.llm.corpus import CONFLICTING_COLUMNS, make_numbered_docs, generate_text

PASSAGE = generate_text(99, 120)
CLEAN_TEXTS = [generate_text(n, 200) for n in range(10)] + [generate_text(10, 20_000)]
DIRTY_TEXTS = [
    f"{generate_text(11, 200)}. You are an idiot.",
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[10]} indeed",
    f"first({PASSAGE})one",
    f"{generate_text(12, 300)}[{PASSAGE}]two",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_numbered_docs(spark, CLEAN_TEXTS + DIRTY_TEXTS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = literal_table(spark, "doc_id bigint, toxic int", [(0, 0), (11, 1)])
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark, corpus):
    decoded_col = BpeCodec.load(spark, get_tokenizer_path(BYTE_BPE_FILE)).decode("ids")
    rows = corpus_pipeline.run(spark, corpus).select("doc_id", decoded_col).collect()
    expected = [
        *enumerate(CLEAN_TEXTS),
        (14, "first()one"),
        (15, f"{generate_text(12, 300)}[]two"),
    ]
    assert sorted(map(tuple, rows)) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, corpus, odd_docs, name, stage):
    result_df = stage(spark, odd_docs, corpus)
    assert result_df.dtypes == odd_docs.dtypes
    assert set(map(tuple, result_df.select(CONFLICTING_COLUMNS).collect())) == {
        tuple(CONFLICTING_COLUMNS)
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, no_docs, name, stage):
    assert stage(spark, no_docs, corpus).collect() == []


def test_tokenize_preserves_upsampled_duplicates(spark, corpus):
    docs_df = jobs.read_table(spark, corpus).filter("doc_id < 2")
    encoded_df = corpus_pipeline.tokenize(spark, docs_df.union(docs_df), corpus)
    assert Counter(row.doc_id for row in encoded_df.collect()) == {0: 2, 1: 2}


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    stage_calls, work_dir = [], str(tmp_path / "work")

    def run_pipeline(last_condition, source_dir=corpus):
        def make_filter_stage(condition):
            return lambda spark, docs, sf_dir: stage_calls.append(
                condition
            ) or docs.filter(condition)

        stages = [
            ("first", make_filter_stage("doc_id < 4")),
            ("last", make_filter_stage(last_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        stage_calls.clear()
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, source_dir, work_dir).collect()
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("assert_true(doc_id < 2, 'stopped') IS NULL")
    assert run_pipeline("doc_id > 1") == [2, 3] and stage_calls == ["doc_id > 1"]
    assert run_pipeline("doc_id > 1") == [2, 3] and stage_calls == []
    stage_metadata = read_json(spark, f"{work_dir}/last.json")
    assert (stage_metadata["rows_in"], stage_metadata["rows_out"]) == (4, 2)

    make_numbered_docs(spark, "abc").write.parquet(
        f"{tmp_path}/other/documents.parquet"
    )
    assert (
        run_pipeline("doc_id > 1", f"{tmp_path}/other") == [2] and len(stage_calls) == 2
    )
