"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source_size``. A running total of these
values is computed per source and shifted by one random offset, and a document is emitted once for
each integer in its interval of that total. Its copy count is therefore the expected value rounded
down or up, and is unbiased.

The running total is ordered by ascending document size, so rounding errors cancel between
similarly sized documents: a source misses its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cargolake.llm.support.documents import (
    KEY_COLUMNS,
    with_document_key,
    deduplicate_by_key,
)
from cargolake.llm.support.words import WORD_PATTERN
from cargolake.operators.joins import lookup_join
from cargolake.operators.numbering import with_row_number
from cargolake.operators.running import with_running_total
from cargolake.sources.scratch import materialize

WeightFn = Callable[[DataFrame], DataFrame]
"""Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``."""

# Decimal sums are exact, so the result does not depend on partitioning.
_DECIMAL_TYPE = "decimal(17, 12)"


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFn:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    source = col("source")
    cases = [
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [asc_nulls_last("source")], "place")
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit(list(map(float, weights)))[weight_idx]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Settings that allocate ``budget`` times the corpus word count across sources by weight.

    Each source is capped at ``max_epochs`` times its own word count. Any excess is redistributed
    by weight among the other sources, as long as any is below its cap.
    """

    weigh: WeightFn
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget cannot be negative, nor max_epochs less than 1"
            )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    Sizes and targets are word counts. A source without words has a target of 0 and gets no copies.
    The plan is deterministic for given documents and seed, regardless of row order or partitioning.
    """
    return _build_sampling_plan(docs, mixture).drop(*KEY_COLUMNS)


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` according to the copy counts from :func:`plan_mixture`.

    Rows with the same id, text and source are deduplicated and their copy counts summed.
    """
    copy_counts = (
        _build_sampling_plan(docs, mixture)
        .groupBy(KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    sampled = deduplicate_by_key(with_document_key(docs, "text", "source")).join(
        copy_counts.filter("copies > 0"), KEY_COLUMNS
    )
    return sampled.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def _build_sampling_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize(
        with_document_key(docs, "text", "source").select(
            *KEY_COLUMNS,
            "doc.doc_id",
            struct(col("doc.source").alias("source")).alias("origin"),
            _word_count(col("doc.text")).alias("size"),
        )
    )
    source_targets = _targets(doc_sizes, mixture)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    doc_rates = lookup_join(
        doc_sizes, source_targets, "origin", "inner", spread_by="key_hash"
    ).withColumn(
        "expected", least(sampling_rate, lit(mixture.max_epochs)).cast(_DECIMAL_TYPE)
    )
    running_totals = with_running_total(
        doc_rates.withColumn("draw", xxhash64(*KEY_COLUMNS, lit(mixture.seed))),
        "origin",
        ["size", "draw", *KEY_COLUMNS],
        "expected",
        "reach",
    )
    offset = (pmod(xxhash64("origin", lit(mixture.seed)), 10**12) / 10**12).cast(
        _DECIMAL_TYPE
    )
    interval_end = col("reach").cast("decimal(32, 12)") + offset
    copies = (
        (floor(interval_end) - floor(interval_end - col("expected")))
        .cast("bigint")
        .alias("copies")
    )
    return running_totals.select(
        *KEY_COLUMNS, "doc_id", "origin.source", "size", "source_size", "target", copies
    )


def _word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def _targets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    source_sizes = doc_sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(mixture.weigh(source_sizes))
    cap = col("source_size") * mixture.max_epochs
    target = least(
        cap, col("weight") * _solve_words_per_weight(sources, cap, mixture.budget)
    )
    return sources.select(
        struct("source").alias("origin"), "source_size", target.alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    Iterates until no additional source reaches its cap, running one aggregation per iteration.
    """
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight, min_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 15)"))),
            F.min("weight"),
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError("a source's weight cannot be negative")
        next_estimate = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
