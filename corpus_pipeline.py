"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns. Every stage treats null text as an empty string and
returns an empty result for empty input.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cargolake.llm import jobs
from cargolake.llm.bpe.codec import encode_documents
from cargolake.llm.mixing import mix_sources
from cargolake.llm.repeats.dedup import remove_repeats
from cargolake.llm.simhash.dedup import drop_near_duplicates
from cargolake.llm.toxicity.classifier import drop_toxic
from cargolake.session import build_session
from cargolake.sources.files import join_path, read_json, write_json
from cargolake.sources.scratch import new_scratch_folder, temporary_steps

# Short enough to detect a duplicate passage of 50 typical words.
PASSAGE_BYTES = 250


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a grammar-based classifier trained on the corpus labels."""
    return drop_toxic(docs, jobs.train_corpus_toxicity_model(spark, sf_dir))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that contained nothing else."""
    return remove_repeats(docs, PASSAGE_BYTES)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, jobs.DEFAULT_MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the BPE ``ids`` for every row, including duplicates."""
    return encode_documents(docs, jobs.build_corpus_codec(docs))


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each as Parquet in ``work``.

    Each completed stage writes a ``<name>.json`` manifest with its input and output paths and row
    counts. A rerun with the same ``work`` skips stages already completed for the same input path,
    so the corpus must not change between runs. ``work`` defaults to a new subdirectory of the
    shared scratch directory.
    """
    work = work or new_scratch_folder(spark, "pipeline")
    docs = jobs.read_table(spark, sf_dir)
    input_path = str(sf_dir)
    for name, stage in STAGES:
        manifest_path = join_path(work, f"{name}.json")
        manifest = read_json(spark, manifest_path)
        if manifest is None or manifest["input"] != input_path:
            # Use a unique directory, since an interrupted attempt may have left partial output.
            output_path = join_path(work, f"{name}-{uuid.uuid4().hex}")
            with temporary_steps():
                stage(spark, docs, sf_dir).write.parquet(output_path)
            counts = {
                "rows_in": docs.count(),
                "rows_out": spark.read.parquet(output_path).count(),
            }
            manifest = {"input": input_path, "output": output_path, **counts}
            write_json(spark, manifest_path, manifest)
        input_path = manifest["output"]
        docs = spark.read.parquet(input_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row counts and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--corpus", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--work", required=True, help="where the stages go; reuse it to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("cargolake corpus pipeline")
    run(spark, args.corpus, args.work)
    for name, _ in STAGES:
        manifest = read_json(spark, join_path(args.work, f"{name}.json"))
        print(
            f"{name}: {manifest['rows_in']} -> {manifest['rows_out']} rows in {manifest['output']}"
        )


if __name__ == "__main__":
    main()
