"""Top-k search of a set of queries against all vectors, in blocks of bounded size.

Vectors are sharded by descending norm. Searching the first shard sets each query's score threshold.
A query is then sent only to shards whose maximum norm could reach that threshold, and a vector only
to blocks containing a query whose threshold it could reach.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
)

from cargolake.functions.columns import ColumnOrName
from cargolake.llm.search.buckets import (
    NO_THRESHOLD,
    TOLERANCE_FACTOR,
    Vectors,
    search_shard,
)
from cargolake.llm.support.ragged import list_offsets
from cargolake.llm.support.steps import (
    materialize_and_release_shuffles,
    get_shuffle_partitions,
)
from cargolake.llm.support.workers import prepare_workers
from cargolake.operators.joins import lookup_join
from cargolake.operators.numbering import with_row_number

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 2048

# Inner products of vectors up to this norm always fit in a bigint.
_MAX_NORM = 3e9


def quantize(embedding: ColumnOrName, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that is not a finite bigint."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` vectors with the largest inner product for each query.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; shorter arrays are
    zero-padded. The result has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query never matches its own id, ties go to the smaller id, and duplicate rows count as
    separate queries or candidates. A row is excluded if its id, its vector or any component is
    null, or if its norm exceeds 3e9, since its inner products could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors_df.sparkSession)
    shards_df = _partition_by_norm(vectors_df, shard_vectors, "shard")
    query_blocks_df = _partition_by_norm(queries_df, block_queries, "block")
    max_block = query_blocks_df.agg(F.max("block")).first()[0] or 0
    candidates_df = shards_df.withColumn(
        "block", explode(sequence(lit(0), lit(max_block)))
    )

    initial_queries_df = query_blocks_df.withColumns(
        {"shard": lit(0), "floor": lit(NO_THRESHOLD)}
    )
    initial_matches_df = materialize_and_release_shuffles(
        _search_partitions(initial_queries_df, candidates_df.filter("shard = 0"), k)
    )
    thresholds_df = initial_matches_df.groupBy("place").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )

    max_norms_df = materialize_and_release_shuffles(
        shards_df.filter("shard > 0")
        .groupBy("shard")
        .agg(F.max("norm").alias("longest"))
    )
    bounded_queries_df = materialize_and_release_shuffles(
        query_blocks_df.join(thresholds_df, "place", "left")
    ).withColumn("floor", coalesce("floor", lit(NO_THRESHOLD)))
    query_shards_df = bounded_queries_df.withColumn(
        "shard", explode(sequence(lit(0), lit(max_norms_df.count())))
    )
    active_queries_df = lookup_join(
        query_shards_df, max_norms_df, "shard", "inner", spread_by="place"
    ).filter(col("norm") * col("longest") * TOLERANCE_FACTOR >= col("floor"))
    matches_df = initial_matches_df.unionByName(
        _search_partitions(
            active_queries_df,
            prune_by_norm(candidates_df.filter("shard > 0"), bounded_queries_df),
            k,
        )
    )
    rank = row_number().over(
        Window.partitionBy("place").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def prune_by_norm(candidates_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Keep vectors whose ``norm`` could meet the threshold (``floor``) of a query in their ``block``."""
    required_norm = col("floor") / greatest(col("norm") * TOLERANCE_FACTOR, lit(1.0))
    min_norms_df = materialize_and_release_shuffles(
        queries_df.groupBy("block").agg(F.min(required_norm).alias("shortest"))
    )
    joined_df = lookup_join(
        candidates_df, min_norms_df, "block", "inner", spread_by="place"
    )
    return joined_df.filter(col("norm") >= col("shortest")).drop("shortest")


def _partition_by_norm(
    df: DataFrame, partition_size: int, partition_col: str
) -> DataFrame:
    """Number valid rows by descending norm as ``place`` and assign them to fixed-size partitions."""
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.withColumn("norm", sqrt(squared_norm)).filter(
        col("vec_id").isNotNull() & (col("norm") <= _MAX_NORM)
    )
    numbered_df = with_row_number(valid_df, [desc("norm"), "vec_id"], "place")
    return numbered_df.withColumn(
        partition_col, floor((col("place") - 1) / partition_size).cast("int")
    )


def _search_partitions(
    queries_df: DataFrame, vectors_df: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches within each (block, shard) group."""

    def search_group(block: pa.Table, shard: pa.Table) -> pa.Table:
        num_dims = max(
            _get_vector_dimensions(block).max(initial=0),
            _get_vector_dimensions(shard).max(initial=0),
        )
        thresholds = block["floor"].to_numpy()
        matches = search_shard(
            _to_vectors(block, num_dims), thresholds, _to_vectors(shard, num_dims), k
        )
        matched_queries = block.select(["place", "vec_id"]).take(matches.query)
        return pa.table(
            [*matched_queries.columns, matches.vec_id, matches.score],
            ["place", "query_id", "vec_id", "score"],
        )

    group_cols = ["block", "shard"]
    grouped_queries, grouped_vectors = (
        df.repartition(get_shuffle_partitions(df), *group_cols).groupBy(group_cols)
        for df in (queries_df, vectors_df)
    )
    return grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_group, "place bigint, query_id bigint, vec_id bigint, score bigint"
    )


def _get_vector_dimensions(table: pa.Table) -> np.ndarray:
    return np.diff(list_offsets(table["vector"].combine_chunks()))


def _to_vectors(table: pa.Table, num_dims: int) -> Vectors:
    values = np.zeros((table.num_rows, num_dims), np.int64)
    values[np.arange(num_dims) < _get_vector_dimensions(table)[:, None]] = (
        table["vector"].combine_chunks().flatten()
    )
    return Vectors(table["vec_id"].to_numpy(), values, table["norm"].to_numpy())
