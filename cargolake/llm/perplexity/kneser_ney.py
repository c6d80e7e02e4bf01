"""Train an interpolated modified Kneser-Ney trigram model using aggregations and joins.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998), applied to a fixed subword vocabulary. The model is not pruned.

Weights are stored so that a text's log probability is a sum of independent n-gram lookups. An
n-gram's weight is its log gain over the backoff estimate, plus the log backoff weight applied to
the next token when the n-gram is that token's context. Unseen n-grams have zero weight.

The joins have no hot keys: each context or suffix occurs at most once per vocabulary token.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log, shiftright, when

from cargolake.llm.perplexity.ngrams import (
    END,
    NGRAM_ORDER,
    START,
    TOKEN_BITS,
    TOKEN_MASK,
    extract_ngrams,
)
from cargolake.llm.support.steps import materialize_and_release_shuffles
from cargolake.llm.support.vocabularies import WordTokenizer
from cargolake.llm.support.workers import Batches
from cargolake.sources.literals import literal_table

# Weights are fixed-point integers (millionths of a nat), so sums are order-independent.
UNITS_PER_NAT = 1_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, stored as additive log-probability weights.

    ``weights`` has the ``order``, ``gram`` and ``weight`` of every observed n-gram of two or more
    tokens. ``token_weights`` has one entry per possible token, and ``start_weight`` is added once
    per text.
    """

    tokenizer: WordTokenizer
    weights: DataFrame
    token_weights: np.ndarray
    start_weight: int


def train_kneser_ney(train_df: DataFrame, tokenizer: WordTokenizer) -> KneserNeyModel:
    """Train on the ``text`` column of ``train_df``. Empty input produces a uniform model."""
    if tokenizer.size > END:
        raise ValueError(f"the tokenizer has more than {END} ids")
    counts = {
        NGRAM_ORDER: materialize_and_release_shuffles(
            _count_ngrams(train_df, tokenizer)
        )
    }
    for order in range(NGRAM_ORDER - 1, 0, -1):
        by_suffix = counts[order + 1].groupBy(_last_tokens(order).alias("gram"))
        counts[order] = materialize_and_release_shuffles(
            by_suffix.agg(F.count("*").alias("n"))
        )

    uniform_prob = 1 / (tokenizer.size + 1)
    lower_order_df = literal_table(
        train_df.sparkSession, "gram bigint, p double", [(0, uniform_prob)]
    )
    gains, contexts = {}, {}
    for order in range(1, NGRAM_ORDER + 1):
        discounted_df = counts[order].withColumn("discount", _discount(counts[order]))
        contexts[order] = materialize_and_release_shuffles(
            _aggregate_contexts(discounted_df)
        )
        gains[order] = lower_order_df = materialize_and_release_shuffles(
            _interpolate_probabilities(
                discounted_df, contexts[order], lower_order_df, order
            )
        )

    weights = {
        order: _weights(gains[order], contexts.get(order + 1), order) for order in gains
    }
    unseen_log_prob = math.log(uniform_prob) + _get_initial_backoff(contexts[1], 1)
    token_weights = np.full(TOKEN_MASK + 1, round(unseen_log_prob * UNITS_PER_NAT))
    unigrams = weights.pop(1).toArrow()
    token_weights[unigrams["gram"].to_numpy()] += unigrams["weight"].to_numpy()
    initial_backoff = sum(
        _get_initial_backoff(contexts[order], order) for order in weights
    )
    higher_order_df = reduce(DataFrame.unionByName, weights.values())
    return KneserNeyModel(
        tokenizer,
        higher_order_df,
        token_weights,
        round(initial_backoff * UNITS_PER_NAT),
    )


def estimate_discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return _FALLBACK_DISCOUNTS
    base_discount = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    discounts = tuple(
        n - (n + 1) * base_discount * count_of_counts[n + 1] / count_of_counts[n]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _count_ngrams(texts_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    def count_batch_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            ngrams, _ = extract_ngrams(tokenizer.encode_batch(batch["text"]))
            yield pa.record_batch(
                list(np.unique(ngrams, return_counts=True)), ["gram", "n"]
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_batch_ngrams, "gram bigint, n bigint"
    )
    return partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(counts_df: DataFrame) -> Column:
    d1, d2, d3_plus = estimate_discounts(
        dict(counts_df.filter("n <= 4").groupBy("n").count().collect())
    )
    return when(col("n") == 1, d1).when(col("n") == 2, d2).otherwise(d3_plus)


def _aggregate_contexts(discounted_df: DataFrame) -> DataFrame:
    """Compute each context's total count and backoff weight (the mass freed by discounting)."""
    return discounted_df.groupBy(_context().alias("context")).agg(
        F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("backoff")
    )


def _interpolate_probabilities(
    discounted_df: DataFrame,
    contexts_df: DataFrame,
    lower_order_df: DataFrame,
    order: int,
) -> DataFrame:
    """Compute each n-gram's probability ``p`` and its log ``gain`` over the backoff estimate."""
    backoff_prob = col("backoff") * col("shorter")
    p = (col("n") - col("discount")) / col("total") + backoff_prob
    return (
        discounted_df.withColumn("context", _context())
        .join(contexts_df, "context")
        .withColumn("suffix", _last_tokens(order - 1))
        .join(lower_order_df.selectExpr("gram AS suffix", "p AS shorter"), "suffix")
        .select("gram", p.alias("p"), log(p / backoff_prob).alias("gain"))
    )


def _weights(
    gains_df: DataFrame, higher_order_contexts_df: DataFrame | None, order: int
) -> DataFrame:
    log_weight = col("gain")
    if higher_order_contexts_df is not None:
        gains_df = gains_df.join(
            higher_order_contexts_df.withColumnRenamed("context", "gram"),
            "gram",
            "left",
        )
        log_weight += coalesce(log("backoff"), lit(0.0))
    weight = floor(log_weight * UNITS_PER_NAT + 0.5).cast("int")
    return gains_df.select(lit(order).alias("order"), "gram", weight.alias("weight"))


def _get_initial_backoff(contexts_df: DataFrame, order: int) -> float:
    """Return the log backoff weight of the start-of-text context."""
    start_context = sum(START << position * TOKEN_BITS for position in range(order - 1))
    rows = contexts_df.filter(col("context") == start_context).collect()
    return math.log(rows[0].backoff) if rows else 0.0


def _context() -> Column:
    return shiftright("gram", TOKEN_BITS)


def _last_tokens(num_tokens: int) -> Column:
    return col("gram").bitwiseAND((1 << num_tokens * TOKEN_BITS) - 1)
