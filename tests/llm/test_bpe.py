"""Test BPE against the tokenizers library, and the lexicon against a Python dict."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from cargolake.llm import jobs
from cargolake.llm.bpe.codec import BpeCodec, encode_documents
from cargolake.llm.bpe.lexicon import Lexicon, compile_lexicon
from cargolake.llm.bpe.vocabulary import Vocabulary
from cargolake.llm.support.ragged import concat_lists
from cargolake.llm.support.vocabularies import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    get_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_numbered_docs

FRAGMENTS = [
    *" \n\t'.sa1é日😀　\x85",
    "  ",
    "'s",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(BYTE_BPE_FILE))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_lexicon(directory, entries):
    path = directory / "lexicon.arrow"
    path.write_bytes(compile_lexicon(entries))
    return Lexicon(str(path))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6))
def test_split_and_merge_match_reference_tokenizer(library, vocabulary, texts):
    words, offsets = vocabulary.splitter.split(pa.array(texts, pa.string()))
    ids = concat_lists(vocabulary.merge(words), offsets)
    assert ids.to_pylist() == [encode_with_library(library, text) for text in texts]
    assert vocabulary.spell(ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(50_200, 50_300))))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(library, vocabulary, ids):
    decoded = vocabulary.spell(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


SHORT_WORDS = st.text("ab\0", min_size=1, max_size=5).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(SHORT_WORDS, st.lists(st.integers(0, 2), max_size=3)),
    st.lists(SHORT_WORDS),
)
def test_lexicon_lookup_matches_dict(tmp_path_factory, entries, extra_words):
    queries = [*extra_words, *entries]
    lexicon = make_lexicon(tmp_path_factory.mktemp("lexicon"), entries)
    found, ids = lexicon.look_up(pa.array(queries, pa.binary()))
    assert found.tolist() == [word in entries for word in queries]
    assert ids.to_pylist() == [entries[word] for word in queries if word in entries]


def test_lexicon_shares_suffix_states(tmp_path):
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alking": 7, b"alked": 8}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # The start state, one each after the stem, a, l, k, i, n and e, end of word, and the sink.
    assert make_lexicon(tmp_path, entries).states == 10


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_edge_case_rows_round_trip_with_any_lexicon_size(
    spark, odd_docs, library, lexicon_words
):
    codec = BpeCodec.load(spark, get_tokenizer_path(BYTE_BPE_FILE)).fitted_to(
        odd_docs, lexicon_words
    )
    rows = (
        encode_documents(odd_docs, codec)
        .withColumn("text", codec.decode("ids"))
        .collect()
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in rows) == Counter(
        (doc_id, tuple(encode_with_library(library, text)), text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_lexicon_contains_most_frequent_words(spark):
    docs = make_numbered_docs(spark, [" often often often twice", " twice once often"])
    codec = BpeCodec.load(spark, get_tokenizer_path(BYTE_BPE_FILE)).fitted_to(
        docs, words=1
    )
    lexicon = Lexicon(SparkFiles.get(codec.lexicon_file))
    assert lexicon.look_up(pa.array([" often", " twice", " once"]))[0].tolist() == [
        1,
        0,
        0,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert encode_documents(no_docs, jobs.build_corpus_codec(no_docs)).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(get_tokenizer_path(WORD_BPE_FILE))


def test_sample_digests_match_reference_tokenizer(
    spark, sample_data, sample_texts, library
):
    def compute_digests(text):
        ids = encode_with_library(library, text)
        joined_ids = ",".join(map(str, ids))
        return [
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        ]

    rows = jobs.bpe_round_trip(spark, sample_data("sf0.001")).collect()
    expected = {doc_id: compute_digests(text) for doc_id, text in sample_texts.items()}
    assert {doc_id: rest for doc_id, *rest in rows} == expected
