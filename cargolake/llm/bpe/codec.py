"""BPE corpus encoding: precompute token ids for frequent words and run merges only on the rest."""

from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, size

from cargolake.functions.columns import ColumnOrName
from cargolake.llm.bpe.lexicon import Lexicon, compile_lexicon
from cargolake.llm.bpe.vocabulary import Vocabulary
from cargolake.llm.support.ragged import interleave, concat_lists
from cargolake.llm.support.steps import materialize_and_release_shuffles
from cargolake.llm.support.workers import Batches, prepare_workers, distribute_file

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 48


@dataclass(frozen=True)
class BpeCodec:
    """Byte-level BPE column functions whose output matches the ``tokenizers`` library.

    The lexicon is only a cache: its contents do not affect the token ids.
    """

    vocabulary_file: str
    lexicon_file: str

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_path: str) -> "BpeCodec":
        """Load a codec with an empty lexicon, so BPE merges run on every word."""
        prepare_workers(spark)
        vocabulary_file = distribute_file(
            spark, Path(tokenizer_path).read_bytes(), ".json"
        )
        return cls(
            vocabulary_file, distribute_file(spark, compile_lexicon({}), ".arrow")
        )

    def fitted_to(self, docs: DataFrame, words: int = MAX_LEXICON_WORDS) -> "BpeCodec":
        """Return a copy with a lexicon of up to ``words`` most frequent words in ``docs``."""
        batch_counts = docs.select("text").mapInArrow(
            self._count_words, "word binary, n bigint"
        )
        word_counts = materialize_and_release_shuffles(
            batch_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
        )

        @arrow_udf("array<int>")
        def bpe_merge(word_batch: pa.Array) -> pa.Array:
            return _load_vocabulary(self.vocabulary_file).merge(word_batch)

        frequent_words = word_counts.filter(
            col("n") > _find_frequency_cutoff(word_counts, words)
        )
        columns = (
            frequent_words.select("word", bpe_merge("word"))
            .toArrow()
            .to_pydict()
            .values()
        )
        lexicon = compile_lexicon(dict(zip(*columns)))
        return replace(
            self, lexicon_file=distribute_file(docs.sparkSession, lexicon, ".arrow")
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode each text to token ids without truncation. Null text yields an empty array.

        No special tokens are added, but any that appear literally in the text map to their ids.
        """

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return self._encode_batch(texts)

        return bpe_encode(text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, keeping special tokens. A null array yields an empty string."""

        @arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return _load_vocabulary(self.vocabulary_file).spell(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode each text, returning a struct of ``ids`` and the decoded ``text``.

        Uses one Python worker per task; combining :meth:`encode` and :meth:`decode` uses two.
        """

        @arrow_udf("ids array<int>, text string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = self._encode_batch(texts)
            decoded = _load_vocabulary(self.vocabulary_file).spell(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

        return bpe_round_trip(text)

    def _encode_batch(self, texts: pa.Array) -> pa.ListArray:
        vocabulary = _load_vocabulary(self.vocabulary_file)
        words, offsets = vocabulary.splitter.split(texts)
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = _load_lexicon(self.lexicon_file).look_up(
            words.dictionary
        )
        ids = interleave(
            in_lexicon,
            lexicon_ids,
            vocabulary.merge(words.dictionary.filter(~in_lexicon)),
        )
        return concat_lists(ids.take(words.indices), offsets)

    def _count_words(self, batches: Batches) -> Batches:
        splitter = _load_vocabulary(self.vocabulary_file).splitter
        for batch in batches:
            words, counts = pc.value_counts(splitter.split(batch["text"])[0]).flatten()
            is_short = pc.less_equal(pc.binary_length(words), MAX_LEXICON_WORD_BYTES)
            yield pa.record_batch(
                {"word": words.cast(pa.binary()), "n": counts}
            ).filter(is_short)


def encode_documents(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Tokenize every row of ``docs``, returning ``doc_id``, ``n_tokens`` and ``ids``."""
    encoded = docs.select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select("doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids")


def _find_frequency_cutoff(word_counts: DataFrame, words: int) -> int:
    """Return the lowest frequency exceeded by at most ``words`` words."""
    for frequency, n_words in (
        word_counts.groupBy("n").count().orderBy(desc("n")).take(words + 1)
    ):
        words -= n_words
        if words < 0:
            return frequency
    return 0


@lru_cache(maxsize=2)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


@lru_cache(maxsize=2)
def _load_lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))
