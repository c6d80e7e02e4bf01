"""Jobs that run the operators over a corpus folder with production settings.

A corpus folder contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. When
an operator's output is as large as the corpus, its job returns sizes and checksums instead, so
runs can be compared. Held-out documents are excluded from model training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from cargolake.llm.bpe.codec import BpeCodec
from cargolake.llm.language.identify import train_language_model
from cargolake.llm.mixing import Mixture, plan_mixture, round_robin_weights
from cargolake.llm.perplexity.kneser_ney import train_kneser_ney
from cargolake.llm.perplexity.scoring import compute_perplexities, with_keep_flag
from cargolake.llm.records.shards import read_records, write_records
from cargolake.llm.repeats.dedup import find_repeats, remove_spans
from cargolake.llm.search.top_k import quantize, top_k
from cargolake.llm.simhash.dedup import near_duplicate_groups
from cargolake.llm.sketches import BottomK
from cargolake.llm.support import vocabularies
from cargolake.llm.support.documents import held_out
from cargolake.llm.support.steps import materialize_and_release_shuffles
from cargolake.llm.support.vocabularies import WordTokenizer, get_tokenizer_path
from cargolake.llm.toxicity.classifier import THRESHOLD, ToxicityModel
from cargolake.llm.toxicity.training import train_toxicity
from cargolake.sources.files import join_path
from cargolake.sources.scratch import new_scratch_folder

DEFAULT_MIXTURE = Mixture(round_robin_weights([1, 2, 3]), budget=1.0, max_epochs=3)
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, corpus: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(join_path(corpus, f"{name}.parquet"))


def build_corpus_codec(docs: DataFrame, tokenizers: str | None = None) -> BpeCodec:
    """Build a byte-level BPE codec with a lexicon of the frequent words in ``docs``."""
    path = get_tokenizer_path(vocabularies.BYTE_BPE_FILE, tokenizers)
    return BpeCodec.load(docs.sparkSession, path).fitted_to(docs)


def train_corpus_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train the toxicity grammar, learning its insult terms from the corpus's training labels."""
    labels = read_table(spark, corpus, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, corpus), labels)


def bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, then hash its token ids and decoded text."""
    docs = read_table(spark, corpus)
    round_tripped = docs.select(
        "doc_id", build_corpus_codec(docs, tokenizers).round_trip("text").alias("trip")
    )
    return round_tripped.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, corpus: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is a multiple of ``every``.

    Embeddings are quantized in steps of 1/64.
    """
    embeddings = read_table(spark, corpus, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % every == 0), vectors, k)


def source_mix(
    spark: SparkSession, corpus: str, mixture: Mixture = DEFAULT_MIXTURE
) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mixture(read_table(spark, corpus), mixture)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_sketches(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's bottom-k sketch and estimated number of distinct shingles."""
    bottom_k = BottomK()
    sketches = read_table(spark, corpus).select(
        "doc_id", bottom_k.sketch("text").alias("sketch")
    )
    return sketches.withColumn("distinct_shingles", bottom_k.distinct_count("sketch"))


def quality_scores(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Train on documents labelled high quality; return each document's perplexity and keep flag."""
    docs = read_table(spark, corpus)
    high_quality_ids = (
        read_table(spark, corpus, "labels").filter("quality = 1").select("doc_id")
    )
    train_docs = materialize_and_release_shuffles(
        docs.filter(~held_out())
        .join(high_quality_ids, "doc_id", "left_semi")
        .select("text")
    )
    tokenizer = WordTokenizer(
        spark, get_tokenizer_path(vocabularies.WORD_BPE_FILE, tokenizers)
    )
    scored = compute_perplexities(docs, train_kneser_ney(train_docs, tokenizer))
    return with_keep_flag(scored).withColumn("held_out", held_out())


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document for toxicity, setting ``predicted`` to 1 at or above the threshold."""
    score = train_corpus_toxicity_model(spark, corpus).score("text").alias("score")
    scored = read_table(spark, corpus).select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document stats and a hash of what remains."""
    deduplicated = find_repeats(
        read_table(spark, corpus).select("doc_id", "text")
    ).select(
        "doc.doc_id",
        coalesce(octet_length("doc.text"), lit(0)).cast("bigint").alias("n_bytes"),
        size("spans").cast("bigint").alias("n_spans"),
        remove_spans("doc.text", "spans").alias("kept"),
    )
    n_removed = (col("n_bytes") - octet_length("kept")).alias("n_removed")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", n_removed, "n_spans", digest)


def language_guesses(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_table(spark, corpus)
    vocabulary_path = get_tokenizer_path(vocabularies.SENTENCEPIECE_FILE, tokenizers)
    prediction = train_language_model(
        docs.filter(~held_out()), vocabulary_path
    ).identify("text")
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def token_records(
    spark: SparkSession,
    corpus: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write tokenized documents as records, then read back their offsets, sizes and checksums."""
    folder = folder or new_scratch_folder(spark, "records")
    tokenizer = WordTokenizer(
        spark, get_tokenizer_path(vocabularies.WORD_BPE_FILE, tokenizers)
    )
    docs = read_table(spark, corpus)
    write_records(
        docs, folder, "text", encode=tokenizer.encode_batch, end_id=END_OF_DOCUMENT
    )
    return read_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, corpus))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


JOBS = {
    job.__name__: job
    for job in (
        bpe_round_trip,
        nearest_embeddings,
        source_mix,
        document_sketches,
        quality_scores,
        toxicity_scores,
        repeated_passages,
        language_guesses,
        token_records,
        near_duplicates,
    )
}
