"""Group near-duplicate documents by the Hamming distance between their fingerprints.

When the bits are split into ``radius + 1`` bands, two fingerprints within the radius match in at
least one band, so only those that share a band value are compared. A bucket too large for one task
is split recursively on its remaining bits. This preserves every edge and always terminates, because
a bucket with few unmasked bits cannot hold many distinct fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
)

from cargolake.functions.columns import ColumnOrName
from cargolake.llm.simhash.bit_planes import (
    BITS,
    find_close_pairs,
    label_components,
    to_bits,
)
from cargolake.llm.support import ragged
from cargolake.llm.support.documents import (
    KEY_COLUMNS,
    with_document_key,
    deduplicate_by_key,
)
from cargolake.llm.support.steps import materialize_and_release_shuffles
from cargolake.llm.support.words import shingle_hashes
from cargolake.llm.support.workers import Batches, prepare_workers
from cargolake.operators.components import connected_components
from cargolake.operators.joins import lookup_join

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
FINGERPRINTS_PER_BUCKET = 2048


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and blank texts have the fingerprint 0 and are matched like any other text.
    """
    grouped_df = _with_group_representatives(docs_df, shingle_words, radius)
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, choosing the smallest id."""
    grouped_df = _with_group_representatives(docs_df, shingle_words, radius)
    representatives_df = (
        grouped_df.filter(col("leader.key") == struct(*KEY_COLUMNS))
        .select(KEY_COLUMNS)
        .distinct()
    )
    return (
        deduplicate_by_key(with_document_key(docs_df, "text"))
        .join(representatives_df, KEY_COLUMNS, "left_semi")
        .select("doc.*")
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, radius: int, bucket_size: int = FINGERPRINTS_PER_BUCKET
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect distinct ``fingerprint`` values within ``radius``.

    Each task reduces its matching pairs to one edge per fingerprint, which preserves the
    connected components.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    prepare_workers(fingerprints_df.sparkSession)

    def build_bucket_edges(batches: Batches) -> Batches:
        for batch in ragged.rebatch_by_group(batches, "mask", "bucket"):
            values = batch["fingerprint"].to_numpy()
            sizes = ragged.run_lengths(
                batch["mask"].to_numpy(), batch["bucket"].to_numpy()
            )
            pairs = find_close_pairs(values, np.repeat(np.cumsum(sizes), sizes), radius)
            roots = values[label_components(len(values), pairs)]
            yield pa.record_batch({"a": roots, "b": values}).filter(roots != values)

    buckets_df = reduce(
        DataFrame.unionByName,
        _build_bounded_buckets(fingerprints_df, radius, bucket_size),
    )
    partitioned_df = buckets_df.repartition("mask", "bucket")
    sorted_df = partitioned_df.sortWithinPartitions("mask", "bucket", "fingerprint")
    return sorted_df.mapInArrow(build_bucket_edges, "a bigint, b bigint")


def _with_group_representatives(
    docs_df: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the id and key of its group's representative."""
    prepare_workers(docs_df.sparkSession)
    fingerprint = _simhash("doc.text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize_and_release_shuffles(
        with_document_key(docs_df, "text").select(
            *KEY_COLUMNS, "doc.doc_id", fingerprint
        )
    )
    sort_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", struct(*KEY_COLUMNS).alias("key")
    )
    distinct_df = materialize_and_release_shuffles(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components_df = connected_components(build_fingerprint_edges(distinct_df, radius))
    labelled_df = materialize_and_release_shuffles(
        distinct_df.join(
            components_df.toDF("fingerprint", "component"), "fingerprint", "left"
        ).select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup_df = lookup_join(
        labelled_df, representatives_df, "component", "inner", spread_by="fingerprint"
    )
    lookup_df = lookup_df.select("fingerprint", "leader")
    return lookup_join(
        fingerprints_df, lookup_df, "fingerprint", "inner", spread_by="key_hash"
    )


def _simhash(text: ColumnOrName, shingle_words: int) -> Column:
    """Compute the SimHash: a bit is 1 if it is set in more than half of the shingle hashes."""

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        majority_bits = np.empty((len(texts), BITS), bool)
        for row, hashes in zip(majority_bits, shingle_hashes(texts, shingle_words)):
            row[:] = to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return pa.array(np.packbits(majority_bits, bitorder="little").view(np.int64))

    return simhash(text)


def _build_bounded_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield bucket assignments as DataFrames of ``mask``, ``bucket`` and ``fingerprint``.

    Every pair of fingerprints within ``radius`` shares at least one bucket.
    """
    keys = ["mask", "bucket"]
    pending_df, masks = fingerprints_df.withColumn("mask", lit(0).cast("bigint")), [0]
    while masks:
        extended_masks = [_extend_mask(mask, radius + 1) for mask in masks]
        bands_by_mask = map_from_arrays(
            lit(masks).cast("array<bigint>"), lit(extended_masks)
        )
        exploded_df = pending_df.select(
            explode(bands_by_mask[col("mask")]).alias("mask"), "fingerprint"
        )
        banded_df = materialize_and_release_shuffles(
            exploded_df.withColumn("bucket", expr("fingerprint & mask"))
        )
        sizes_df = banded_df.groupBy(keys).count()
        oversized_df = materialize_and_release_shuffles(
            sizes_df.filter(col("count") > max(bucket_size, 2**radius)).select(keys)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        join_oversized = partial(
            lookup_join, banded_df, oversized_df, keys, spread_by="fingerprint"
        )
        yield join_oversized("left_anti")
        pending_df = join_oversized("left_semi")


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Extend ``mask`` with each of ``num_bands`` disjoint bands of its unset bits, as signed ints."""
    unset_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    signed_values = [-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in unset_bits]
    return [mask + sum(signed_values[band::num_bands]) for band in range(num_bands)]
