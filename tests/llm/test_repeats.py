"""Test suffix sorting against ``sorted`` and repeat detection against a sliding-window reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargolake.llm import jobs
from cargolake.llm.repeats.dedup import find_repeats, remove_repeats
from cargolake.llm.repeats.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, make_numbered_docs, generate_text

REPEATED_RUNS = st.tuples(st.text("\0ab", min_size=1, max_size=4), st.integers(1, 150))


def assert_spans(docs_df, rows, length, **options):
    actual = (
        find_repeats(docs_df, length, **options).select("doc.doc_id", "spans").collect()
    )
    expected = plain.repeated_spans([text for _, text, *_ in rows], length)
    assert Counter((doc_id, *map(tuple, spans)) for doc_id, spans in actual) == Counter(
        (row[0], *spans) for row, spans in zip(rows, expected)
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(REPEATED_RUNS, max_size=6),
    st.sampled_from([7, 100, 10_000]),
    st.integers(1, 3),
)
def test_buckets_form_the_suffix_array(runs, bucket_size, stride):
    text = "".join(pattern * repeats for pattern, repeats in runs).encode()
    offsets = np.arange(0, len(text), stride)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(offsets, bucket_size)
    assert np.concatenate(list(buckets)).tolist() == sorted(
        offsets, key=lambda offset: text[offset:]
    )


def test_bucket_size_is_bounded_for_single_character_run():
    buckets = SuffixSorter(np.full(50_000, ord("a"), np.uint8)).buckets(
        np.arange(50_000), 1000
    )
    assert max(map(len, buckets)) < 2500


def test_handles_edge_case_rows(odd_docs):
    assert_spans(odd_docs, EDGE_CASE_ROWS, 400)


def test_matches_respect_min_length_and_document_boundaries(spark):
    below_min, at_min, split_text = (
        generate_text(seed, 200, "a b c d e")[:400] for seed in (1, 2, 3)
    )
    texts = [f"<{below_min[1:]}>", f"[{below_min[1:]}]", f"<{at_min}>", f"[{at_min}]"]
    repeats_df = find_repeats(
        make_numbered_docs(
            spark, [*texts, split_text[:200], split_text[200:], split_text]
        )
    )
    spans = {
        row.doc.doc_id: list(map(tuple, row.spans))
        for row in repeats_df.collect()
        if row.spans
    }
    assert spans == {2: [(1, 401)], 3: [(1, 401)]}


@pytest.mark.parametrize("length", [1, 14])
def test_finds_short_repeats_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(30)] + [
        "xyx"
    ]
    assert_spans(make_numbered_docs(spark, texts), list(enumerate(texts)), length)


def test_splitting_skewed_anchors_preserves_matches(spark, without_broadcasts):
    passages = [generate_text(0, word_count) for word_count in (25, 58, 120)]
    texts = [
        f"{generate_text(n, 40)} {passages[n % 3]} {generate_text(n + 500, 40)}"
        for n in range(1, 90)
    ]
    texts += [*texts[:5], "a" * 401, "xy" * 199 + generate_text(999, 80)]
    assert_spans(
        make_numbered_docs(spark, texts), list(enumerate(texts)), 400, anchor_pieces=3
    )


def test_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    # Both accented characters share a UTF-8 lead byte, so the repeat ends mid-character.
    texts = [
        "one 0123456789é!",
        "two-0123456789è?",
        "0123456789",
        "untouched",
        "",
        None,
    ]
    cleaned_df = remove_repeats(make_numbered_docs(spark, texts), min_bytes=10).orderBy(
        "doc_id"
    )
    assert [
        tuple(row) for row in cleaned_df.select("doc_id", "text", "n_chars").collect()
    ] == [
        (0, "one !", 5),
        (1, "two-?", 5),
        (3, "untouched", 9),
        (4, "", 0),
        (5, None, None),
    ]


def test_sample_digests_match_reference(spark, sample_data, sample_texts):
    expected, texts = {}, list(sample_texts.values())
    for doc_id, text, spans in zip(
        sample_texts, texts, plain.repeated_spans(texts, 400)
    ):
        size = len(text.encode())
        cleaned = plain.remove_spans(text, spans)
        expected[doc_id] = [
            size,
            size - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        ]
    rows = jobs.repeated_passages(spark, sample_data("sf0.001")).collect()
    assert {doc_id: rest for doc_id, *rest in rows} == expected
