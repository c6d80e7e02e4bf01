"""Compute perplexity by joining document trigrams against a sharded language model.

The model is never broadcast. It is sharded by each trigram's last two tokens, so one shard serves
both the trigram and bigram lookups (Brants et al., "Large language models in machine translation",
2007). One row per token would shuffle ten times the corpus size, so both sides are shuffled as
sorted, compressed blocks of about two bytes per token. Shards return one partial sum per document.

Perplexity does not detect degenerate repetition: repeating a probable word produces probable text
(Holtzman et al., "The curious case of neural text degeneration", 2020). Scoring therefore also
counts trigrams in repetition loops, so mostly repetitive texts are rejected even at low perplexity.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from cargolake.llm.perplexity.kneser_ney import UNITS_PER_NAT, KneserNeyModel
from cargolake.llm.perplexity.ngrams import (
    ANY,
    END,
    TOKEN_BITS,
    TOKEN_MASK,
    detect_loops,
    extract_ngrams,
    pack,
    unpack,
)
from cargolake.llm.support import ragged
from cargolake.llm.support.documents import KEY_COLUMNS, KEY_DDL, with_document_key
from cargolake.llm.support.steps import (
    materialize_and_release_shuffles,
    get_shuffle_partitions,
)
from cargolake.llm.support.vocabularies import WordTokenizer
from cargolake.llm.support.workers import Batches
from cargolake.operators.joins import lookup_join
from cargolake.operators.running import with_running_total

KEEP_QUANTILE = 0.9
MAX_LOOP_SHARE = 0.5
PASSES = 4

_MIN_SHARDS = 32
_NGRAMS_PER_SHARD = 2_000_000

# An n-gram's key is an invertible hash (odd multiplier) of its last two tokens, then its first token.
# Shards are equal-width key ranges. Lookup requests append the document's index within its block.
_NUM_TOKEN_PAIRS = 1 << 2 * TOKEN_BITS
_HASH_MULTIPLIER = 0x61C88647
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, _NUM_TOKEN_PAIRS)
_DOC_INDEX_BITS = 16
_DOC_INDEX_MASK = (1 << _DOC_INDEX_BITS) - 1

# A model block's payload holds its weights. A request block's payload has one column per requesting
# document, holding the document key and its number of trigrams in repetition loops.
_BLOCK_SCHEMA = "shard bigint, keys binary, payload binary"
_SUM_COLUMNS = ["weight", "tokens", "ends", "looped"]


def compute_perplexities(
    docs_df: DataFrame, model: KneserNeyModel, passes: int = PASSES
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity`` and ``loop_share`` for every row.

    The end-of-text marker is scored as a token, so null and empty texts also have a perplexity.
    ``loop_share`` counts only trigrams that recur within a few words, so it does not grow with length.
    Documents are joined in ``passes`` separate buckets to reduce peak shuffle disk usage.
    """
    keyed_df = with_document_key(docs_df, "text")
    shards = max(_MIN_SHARDS, math.ceil(model.weights.count() / _NGRAMS_PER_SHARD))
    model_blocks_df = materialize_and_release_shuffles(
        _build_model_blocks(model.weights, shards)
    )
    bucket_dfs = (
        keyed_df.filter(pmod("key_hash", passes) == pass_idx)
        for pass_idx in range(passes)
    )
    totals_df = reduce(
        DataFrame.unionByName,
        (
            materialize_and_release_shuffles(
                _join_model_shards(bucket_df, model_blocks_df, shards, model)
            )
            for bucket_df in bucket_dfs
        ),
    )
    # Duplicate rows are aggregated together, and each contributes one end-of-text marker.
    total_weight = col("weight") + col("ends") * model.start_weight
    joined_df = keyed_df.select(*KEY_COLUMNS, "doc.doc_id", "doc.lang").join(
        totals_df, KEY_COLUMNS
    )
    return joined_df.select(
        "doc_id",
        "lang",
        (expr("tokens div ends") - 1).alias("n_tokens"),
        exp(-total_weight / col("tokens") / UNITS_PER_NAT).alias("perplexity"),
        (col("looped") / col("tokens")).alias("loop_share"),
    )


def with_keep_flag(
    scored_df: DataFrame,
    quantile: float = KEEP_QUANTILE,
    max_loop_share: float = MAX_LOOP_SHARE,
) -> DataFrame:
    """Add a per-language perplexity ``cutoff`` and a ``keep`` flag for rows at or below it.

    The cutoff is the exact quantile: the lowest perplexity that at least ``quantile`` of the
    language's rows do not exceed. Ties are kept. Rows above ``max_loop_share`` are never kept.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("the quantile must be from 0 to 1")
    keyed_df = materialize_and_release_shuffles(
        scored_df.select(struct("lang").alias("language"), struct("*").alias("row"))
    )
    histogram_df = keyed_df.groupBy("language", "row.perplexity").agg(
        count("*").alias("n")
    )
    cumulative_df = with_running_total(
        histogram_df, "language", ["perplexity"], "n", "at_most"
    )
    language_counts_df = materialize_and_release_shuffles(
        keyed_df.groupBy("language").agg(count("*").alias("size"))
    )
    cutoffs_df = (
        lookup_join(
            cumulative_df,
            language_counts_df,
            "language",
            "inner",
            spread_by="perplexity",
            keys_from=keyed_df,
        )
        .filter(col("at_most") / col("size") >= quantile)
        .groupBy("language")
        .agg(F.min("perplexity").alias("cutoff"))
    )
    joined_df = lookup_join(
        keyed_df,
        materialize_and_release_shuffles(cutoffs_df),
        "language",
        "inner",
        spread_by="row.doc_id",
    )
    within_cutoff = col("row.perplexity") <= col("cutoff")
    row = col("row").withField("cutoff", col("cutoff"))
    row = row.withField(
        "keep", within_cutoff & (col("row.loop_share") <= max_loop_share)
    )
    return joined_df.select(row.alias("row")).select("row.*")


def _build_model_blocks(weights_df: DataFrame, shards: int) -> DataFrame:
    def pack_model(batches: Batches) -> Batches:
        for batch in batches:
            keys, weights = batch["key"].to_numpy(), batch["weight"].to_numpy()
            shard_slices = _iter_shard_slices(keys >> TOKEN_BITS, shards)
            yield _to_block_batch(
                [
                    (shard_id, pack(keys[key_slice]), weights[key_slice].tobytes())
                    for shard_id, key_slice in shard_slices
                ]
            )

    pair_hash = col("gram") % _NUM_TOKEN_PAIRS * _HASH_MULTIPLIER % _NUM_TOKEN_PAIRS
    first_token = when(col("order") == 2, ANY).otherwise(
        shiftright("gram", 2 * TOKEN_BITS)
    )
    entries_df = weights_df.select(
        (shiftleft(pair_hash, TOKEN_BITS) + first_token).alias("key"), "weight"
    )
    shard_id = shiftright(shiftright("key", TOKEN_BITS) * shards, 2 * TOKEN_BITS)
    return (
        entries_df.repartition(shard_id)
        .sortWithinPartitions("key")
        .mapInArrow(pack_model, _BLOCK_SCHEMA)
    )


def _join_model_shards(
    keyed_df: DataFrame, model_blocks_df: DataFrame, shards: int, model: KneserNeyModel
) -> DataFrame:
    """Compute per-document totals, salting shards by ``lane`` when tasks outnumber shards."""
    num_partitions = get_shuffle_partitions(keyed_df)
    num_salts = max(num_partitions // shards, 1)
    requests_df = (
        keyed_df.select(*KEY_COLUMNS, "doc.text")
        .mapInArrow(
            partial(_emit_lookup_requests, model.tokenizer, shards), _BLOCK_SCHEMA
        )
        .withColumns({"lane": pmod(F.hash("payload"), num_salts), "asks": lit(True)})
    )
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    partial_sums_df = (
        model_blocks_df.withColumn("lane", all_salts)
        .withColumn("asks", lit(False))
        .unionByName(requests_df)
        .repartitionById(
            num_partitions, (col("shard") * num_salts + col("lane")).cast("int")
        )
        .sortWithinPartitions("shard", "lane", "asks")
        .mapInArrow(
            partial(_process_lookup_requests, model.token_weights),
            f"{KEY_DDL}, weight bigint, tokens bigint, ends bigint, looped bigint",
        )
    )
    return partial_sums_df.groupBy(KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _emit_lookup_requests(
    tokenizer: WordTokenizer, shards: int, batches: Batches
) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << _DOC_INDEX_BITS):
            docs = batch.slice(start, 1 << _DOC_INDEX_BITS)
            ngrams, doc_indices = extract_ngrams(tokenizer.encode_batch(docs["text"]))
            keys = (
                ngrams * _HASH_MULTIPLIER & _NUM_TOKEN_PAIRS - 1
            ) << TOKEN_BITS | ngrams >> 2 * TOKEN_BITS
            request_keys = (keys << _DOC_INDEX_BITS | doc_indices).view(np.uint64)
            loop_counts = np.bincount(
                doc_indices[detect_loops(request_keys)], minlength=docs.num_rows
            )
            doc_metadata = np.stack(
                [*(docs[name] for name in KEY_COLUMNS), loop_counts]
            )
            request_keys.sort()
            shard_slices = _iter_shard_slices(
                request_keys >> TOKEN_BITS + _DOC_INDEX_BITS, shards
            )
            yield _to_block_batch(
                [
                    (
                        shard_id,
                        *_encode_lookup_request(request_keys[key_slice], doc_metadata),
                    )
                    for shard_id, key_slice in shard_slices
                ]
            )


def _encode_lookup_request(
    request_keys: np.ndarray, doc_metadata: np.ndarray
) -> tuple[bytes, bytes]:
    """Serialize one shard's lookup request, including only the documents with keys in that shard."""
    doc_indices = (request_keys & _DOC_INDEX_MASK).view(np.int64)
    has_lookups = np.bincount(doc_indices, minlength=doc_metadata.shape[1]) > 0
    return (
        pack(request_keys - np.cumsum(~has_lookups, dtype=np.uint64)[doc_indices]),
        doc_metadata[:, has_lookups].tobytes(),
    )


def _process_lookup_requests(token_weights: np.ndarray, batches: Batches) -> Batches:
    """Stream requests against one in-memory shard at a time. Model blocks must precede their requests."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, shard_blocks in groupby(blocks, itemgetter("shard", "lane")):
        shard = _ModelShard([], token_weights)
        for is_request, group in groupby(shard_blocks, itemgetter("asks")):
            if is_request:
                yield from map(shard.answer, group)
            else:
                shard = _ModelShard(list(group), token_weights)


class _ModelShard:
    def __init__(self, blocks: list[dict], token_weights: np.ndarray):
        # Append a maximum-value sentinel key so that binary search results are always in bounds.
        keys = [*(unpack(block["keys"]) for block in blocks), [np.uint64(2**64 - 1)]]
        weights = [
            *(np.frombuffer(block["payload"], np.int32) for block in blocks),
            [0],
        ]
        keys = np.concatenate(keys)
        weights = np.concatenate(weights)
        sort_order = np.argsort(keys, kind="stable")
        self._keys = keys[sort_order]
        self._weights = weights[sort_order]
        self._token_weights = token_weights

    def answer(self, request: dict) -> pa.RecordBatch:
        request_keys = unpack(request["keys"])
        *doc_keys, loop_counts = np.frombuffer(request["payload"], np.int64).reshape(
            len(KEY_COLUMNS) + 1, -1
        )
        doc_indices = (request_keys & _DOC_INDEX_MASK).view(np.int64)
        keys = request_keys >> _DOC_INDEX_BITS
        run_starts = ragged.run_starts(keys)
        keys = keys[run_starts]
        run_lengths = np.diff(run_starts, append=len(request_keys))
        last_tokens = (keys >> TOKEN_BITS) * _HASH_MULTIPLIER_INVERSE & TOKEN_MASK
        ngram_weights = (
            self._token_weights[last_tokens]
            + self._weigh(keys | ANY)
            + self._weigh(keys)
        )

        token_counts = np.bincount(doc_indices)
        doc_weights = np.bincount(
            doc_indices, np.repeat(ngram_weights, run_lengths)
        ).astype(np.int64)
        end_counts = np.bincount(
            doc_indices[np.repeat(last_tokens == END, run_lengths)],
            minlength=len(token_counts),
        )
        # Every shard receives the loop counts. To avoid double counting, only the one with END emits them.
        return pa.record_batch(
            [
                *doc_keys,
                doc_weights,
                token_counts,
                end_counts,
                loop_counts * end_counts,
            ],
            [*KEY_COLUMNS, *_SUM_COLUMNS],
        )

    def _weigh(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._weights[indices], 0)


def _iter_shard_slices(
    pair_hashes: np.ndarray, shards: int
) -> Iterator[tuple[int, slice]]:
    """Yield ``(shard_id, slice)`` for each shard in a sorted array of token pair hashes."""
    shard_ids = pair_hashes * shards >> 2 * TOKEN_BITS
    starts = ragged.run_starts(shard_ids).tolist()
    for start, stop in zip(starts, [*starts[1:], len(pair_hashes)]):
        yield int(shard_ids[start]), slice(start, stop)


def _to_block_batch(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), ["shard", "keys", "payload"])
