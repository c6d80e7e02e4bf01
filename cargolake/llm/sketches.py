"""Bottom-k MinHash sketches: the k smallest hashes of a document's word shingles.

The k smallest hashes are a uniform sample of a set, and sketches can be merged to get the sketch
of a union (Broder, "On the resemblance and containment of documents", 1997). Every estimate is
exact when the union of the sets involved has fewer than k shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode_outer,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from cargolake.functions.columns import ColumnOrName, as_column
from cargolake.llm.support import ragged
from cargolake.llm.support.words import shingle_hashes
from cargolake.llm.support.workers import prepare_workers

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Column functions on sketches, which are ascending arrays of at most ``k`` signed hashes."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least 2 hashes, and a shingle at least 1 word"
            )

    def sketch(self, text: ColumnOrName) -> Column:
        """Compute the sketch of each text, ignoring differences in whitespace and ASCII case.

        A text shorter than a shingle counts as one shingle. Null or blank text has an empty sketch.
        """
        prepare_workers(SparkSession.active())

        @arrow_udf("array<bigint>")
        def bottom_k(texts: pa.Array) -> pa.Array:
            hashes = shingle_hashes(texts, self.shingle_words)
            sorted_hashes = (np.sort(values.view(np.int64)) for values in hashes)
            sketches = [
                values[ragged.run_starts(values)[: self.k]] for values in sorted_hashes
            ]
            flat_hashes = np.concatenate([np.empty(0, np.int64), *sketches])
            return ragged.to_lists(
                flat_hashes, ragged.lengths_to_offsets(list(map(len, sketches)))
            )

        return bottom_k(text)

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Chunks of a text merge to its full sketch if they overlap by ``shingle_words - 1`` words.
        """
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str
    ) -> DataFrame:
        """Merge the sketches in each group. Each task emits at most k hashes per group."""
        group_key = struct(*group_cols).alias("group")
        hashes_df = df.select(group_key, explode_outer(sketch_col).alias("hash"))
        rank = dense_rank().over(
            Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        )
        bottom_k_df = (
            hashes_df.distinct()
            .withColumn("place", rank)
            .filter(col("place") <= self.k)
        )
        merged_df = bottom_k_df.groupBy("group").agg(
            sort_array(collect_list("hash")).alias("hashes")
        )
        return merged_df.select("group.*", col("hashes").alias(sketch_col))

    def resemblance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        sample = self.merge(left, right)
        return _sample_fraction(
            array_intersect(sample, array_intersect(left, right)), sample, 1.0
        )

    def containment(self, query: ColumnOrName, reference: ColumnOrName) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

        Only hashes in the range covered by the ``reference`` sketch are used. The result is 1 if
        ``query`` is empty, and null if its text is so much smaller that no hash is in that range.
        """
        threshold = coalesce(get(reference, self.k - 1), lit(_MAX_HASH))
        sample = F.filter(query, lambda value: value <= threshold)
        return _sample_fraction(
            array_intersect(query, reference), sample, when(size(query) == 0, 1.0)
        )

    def distinct_count(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
        normalized_kth_hash = get(sketch, self.k - 1) / 2.0**64 + 0.5
        return coalesce(
            try_divide(lit(self.k - 1), normalized_kth_hash),
            size(sketch).cast("double"),
        )


def sketch_to_text(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as a bracketed list of decimal hashes, for stores without array types."""
    return as_column(sketch).cast("string")


def sketch_from_text(text: ColumnOrName) -> Column:
    """Parse a sketch serialized by :func:`sketch_to_text`."""
    return from_json(text, "array<bigint>")


def _sample_fraction(
    matches: Column, sample: Column, default: Column | float
) -> Column:
    return coalesce(try_divide(size(matches), size(sample)), lit(default))
