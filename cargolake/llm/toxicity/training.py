"""Learn a corpus-specific insult lexicon and calibrate toxicity scores from document labels.

A word's strength is the probability that it makes a text toxic, estimated with Bayes' rule from
its toxic and clean document frequencies. Insults often have variants that differ only by suffix,
so stems are scored first and words with an insult stem get a higher prior.
"""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    min_by,
    sequence,
    when,
    xxhash64,
)

from cargolake.llm.support.steps import materialize_and_release_shuffles
from cargolake.llm.support.workers import Batches, prepare_workers
from cargolake.llm.toxicity.classifier import ToxicityModel, tokens
from cargolake.llm.toxicity.word_classes import SEED_INSULTS
from cargolake.operators.joins import lookup_join
from cargolake.sources.literals import literal_table

MAX_TRAINING_LABELS = 200_000

# Priors: one word in a thousand is an insult, and _STRENGTHS maps each strength to its probability
# among insults. Estimates below the minimum strengths are treated as zero.
_INSULT_PRIOR = 0.001
_STRENGTHS = {0.98: 0.7, 0.7: 0.2, 0.4: 0.1}
_LEAST_WORD_STRENGTH = 0.33
_LEAST_STEM_STRENGTH = 0.65

_STEM_LENGTH_RANGE = (4, 12)
_MIN_WORDS_PER_STEM = 5

# L2 penalty that shrinks the calibration coefficients towards their untrained defaults.
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 50


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_TRAINING_LABELS
) -> ToxicityModel:
    """Fit the model to ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_labels`` labelled ids are sampled by hash, which also bounds the data that is
    broadcast and collected. Null labels are ignored, and ids with conflicting labels are treated
    as toxic. Parameters with no evidence in the labels keep their untrained defaults.
    """
    prepare_workers(docs.sparkSession)
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize_and_release_shuffles(
        deduped_labels.orderBy(xxhash64("doc_id")).limit(max_labels)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    toxic_count, total_count = sample.agg(count_if("toxic"), count("*")).first()
    base_rate = (toxic_count + 1) / (total_count + 2)

    word_counts = materialize_and_release_shuffles(_count_words_by_label(examples))
    stems = _learn_insult_stems(word_counts, base_rate)
    model = ToxicityModel(
        SEED_INSULTS | _learn_insult_words(word_counts, stems, base_rate), stems
    )
    train_data = examples.select(col("toxic").cast("double"), *model.features("text"))
    train_data = (
        materialize_and_release_shuffles(
            train_data.toDF("toxic", "constant", "weight", "length")
        )
        .dropna()
        .toArrow()
    )
    targets, *features = (column.to_numpy() for column in train_data.columns)
    coefs = _fit_logistic_regression(
        np.column_stack(features), targets, np.array(model.coefficients)
    )
    return replace(model, coefficients=tuple(coefs.round(6).tolist()))


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each ``word``.

    The toxic count is capped at the word's number of distinct preceding tokens, so duplicate toxic
    documents do not inflate it.
    """
    batch_counts = examples.mapInArrow(
        _count_words_in_batches, "word string, before string, toxic long, clean long"
    )
    contexts = batch_counts.groupBy("word", "before").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "clean"))
    )
    return contexts.groupBy("word").agg(
        least(F.sum("toxic"), count("before")).alias("toxic"),
        F.sum("clean").alias("clean"),
    )


def _count_words_in_batches(batches: Batches) -> Batches:
    schema = pa.schema(
        {"word": "string", "before": "string", "toxic": "int64", "clean": "int64"}
    )
    for batch in batches:
        toxic_counts, clean_counts, contexts = Counter(), Counter(), set()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = tokens(text)
            (toxic_counts if is_toxic else clean_counts).update(set(words))
            if is_toxic:
                contexts.update(zip(words, ["", *words]))
        rows = [
            (word, None, toxic_counts[word], clean_counts[word])
            for word in toxic_counts.keys() | clean_counts.keys()
        ]
        rows += [(word, prev_word, 0, 0) for word, prev_word in contexts]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)


def _explode_stems(word_counts: DataFrame) -> DataFrame:
    """Explode each word into one row per candidate ``stem`` (a proper prefix of the word)."""
    stem_length = explode(sequence(*map(lit, _STEM_LENGTH_RANGE)))
    candidates = word_counts.withColumn("letters", stem_length).filter(
        col("letters") < length("word")
    )
    return candidates.withColumn("stem", left("word", "letters"))


def _learn_insult_stems(word_counts: DataFrame, base_rate: float) -> dict[str, float]:
    stem_counts = (
        _explode_stems(word_counts)
        .groupBy("stem")
        .agg(
            count_if(col("toxic") > 0).alias("members"),
            F.max("toxic").alias("texts"),
            *(F.sum(c).alias(c) for c in ("toxic", "clean")),
        )
        .filter((col("members") >= _MIN_WORDS_PER_STEM) & (col("texts") > 1))
    )
    scored = stem_counts.select(
        "stem", "toxic", _expected_strength(lit(_INSULT_PRIOR**2), base_rate)
    )
    insult_stems = scored.filter(col("strength") >= _LEAST_STEM_STRENGTH).collect()
    redundant_prefixes = {
        (stem[:-1], toxic_count) for stem, toxic_count, _ in insult_stems
    }
    return {
        row.stem: row.strength
        for row in insult_stems
        if row[:2] not in redundant_prefixes
    }


def _learn_insult_words(
    word_counts: DataFrame, stems: dict[str, float], base_rate: float
) -> dict[str, float]:
    """Return each insult's strength, with 0 for seed or stem matches below the threshold."""
    spark = word_counts.sparkSession
    seeds_df = literal_table(
        spark, "word string, seeded double", list(SEED_INSULTS.items())
    )
    stems_df = literal_table(spark, "stem string, strength double", list(stems.items()))
    stem_matches = lookup_join(
        _explode_stems(word_counts), stems_df, "stem", "inner", spread_by="word"
    )
    stem_priors = stem_matches.groupBy("word").agg(
        min_by("strength", "letters").alias("inherited")
    )
    words = word_counts.join(seeds_df, "word", "left").join(stem_priors, "word", "left")
    prior = coalesce("seeded", "inherited")
    strength = _expected_strength(coalesce(prior, lit(_INSULT_PRIOR)), base_rate)
    scored = words.select("word", strength, prior.isNotNull().alias("suspected"))
    is_insult = col("strength") >= _LEAST_WORD_STRENGTH
    lexicon = scored.filter(is_insult | col("suspected"))
    return dict(
        lexicon.select("word", when(is_insult, col("strength")).otherwise(0)).collect()
    )


def _expected_strength(prior: Column, base_rate: float) -> Column:
    """Return the posterior mean strength, given the counts and the ``prior`` insult probability."""
    priors = {strength: prior * share for strength, share in _STRENGTHS.items()} | {
        0: 1 - prior
    }
    log_posteriors = []
    for strength, probability in priors.items():
        toxic_rate = 1 - (1 - base_rate) * (1 - strength)
        log_likelihood = col("toxic") * math.log(toxic_rate) + col("clean") * math.log(
            1 - toxic_rate
        )
        log_posteriors.append(log(probability) + log_likelihood)
    weights = [exp(log_p - greatest(*log_posteriors)) for log_p in log_posteriors]
    mean = sum(strength * weight for strength, weight in zip(priors, weights)) / sum(
        weights
    )
    return mean.alias("strength")


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, initial_coefs: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with Newton's method.

    The step norm is clipped to 1, and the ridge penalty is centred on ``initial_coefs``.
    """
    coefs = initial_coefs.copy()
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (probs - targets) + _RIDGE_PENALTY * (
            coefs - initial_coefs
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(initial_coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.linalg.norm(step), 1)
    return coefs
