"""Test bottom-k sketch estimates against exact metrics computed from full shingle sets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from cargolake.llm.__main__ import main
from cargolake.llm.sketches import BottomK, sketch_from_text, sketch_to_text
from cargolake.sources.literals import literal_table
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def compute_sketch_estimates(spark, bottom_k, pairs):
    texts_df = literal_table(spark, "a string, b string", pairs)
    sketches_df = texts_df.select(*(bottom_k.sketch(name).alias(name) for name in "ab"))
    return sketches_df.select(
        bottom_k.resemblance("a", "b"),
        bottom_k.containment("a", "b"),
        bottom_k.distinct_count("a"),
    ).collect()


def compute_exact_metrics(text_a, text_b):
    a = set(plain.shingles(text_a, 5))
    b = set(plain.shingles(text_b, 5))
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_are_exact_for_small_texts(spark):
    text = generate_text(1, 40)
    pairs = [
        (text, text),
        (text, f"{text} and so on"),
        (text, generate_text(2, 9)),
        ("A\tb", "a b"),
    ]
    assert list(map(tuple, compute_sketch_estimates(spark, BottomK(), pairs))) == [
        compute_exact_metrics(*p) for p in pairs
    ]


def test_estimates_are_within_tolerance_for_large_texts(spark):
    pairs = [
        (generate_text(1, n), f"{generate_text(1, 6000)} {generate_text(2, 3000)}")
        for n in (3000, 8000, 20_000)
    ]
    for estimates, pair in zip(
        compute_sketch_estimates(spark, BottomK(k=1024), pairs), pairs
    ):
        *exact_ratios, exact_count = compute_exact_metrics(*pair)
        assert list(estimates[:2]) == pytest.approx(exact_ratios, abs=0.05)
        assert estimates[2] == pytest.approx(exact_count, rel=0.1)


def test_handles_empty_shingle_sets_and_empty_samples(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", None),
        ("word", generate_text(1, 30_000)),
    ]
    estimates = compute_sketch_estimates(spark, BottomK(k=4), pairs)
    assert list(map(tuple, estimates)) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    bottom_k = BottomK()
    words = generate_text(1, 2000).split()
    rows = [
        ("parts", " ".join(words[start : start + 504])) for start in range(0, 2000, 500)
    ]
    rows += [("parts", None), ("whole", " ".join(words)), (None, "")]
    chunks_df = literal_table(spark, "hash string, text string", rows)
    sketches_df = chunks_df.select("hash", bottom_k.sketch("text").alias("place"))
    merged = dict(bottom_k.merge_by(sketches_df, ["hash"], "place").collect())
    assert merged["parts"] == merged["whole"] and len(merged["whole"]) == 128
    assert merged[None] == []


def test_text_serialization_round_trips_for_edge_case_rows(odd_docs, no_docs):
    sketch_col = BottomK().sketch("text")
    rows = odd_docs.select(
        "text", sketch_col, sketch_from_text(sketch_to_text(sketch_col))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, hashes, deserialized in rows:
        assert deserialized == hashes == sorted(hashes)
        assert len(hashes) == min(len(set(plain.shingles(text, 5))), 128)
    assert no_docs.select(sketch_col).collect() == []


def test_hashes_match_spark_xxhash64(spark):
    hashes_df = spark.range(1).select(
        BottomK().sketch(lit("One  É")), xxhash64(lit("one É"))
    )
    sketch, expected = hashes_df.first()
    assert sketch == [expected]


def test_cli_runs_document_sketches_job(spark, sample_data, sample_texts, tmp_path):
    output_dir = str(tmp_path / "sketches")
    main(
        [
            "document_sketches",
            "--corpus",
            sample_data("sf0.001"),
            "--output",
            output_dir,
        ]
    )
    estimated = (
        spark.read.parquet(output_dir).agg(F.sum("distinct_shingles")).first()[0]
    )
    exact = sum(len(set(plain.shingles(text, 5))) for text in sample_texts.values())
    assert estimated == pytest.approx(exact, rel=0.05)
