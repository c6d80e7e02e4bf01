"""Evaluation metrics for binary classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cargolake.functions.numbers import safe_divide
from cargolake.operators.running import with_running_total


def compute_roc_auc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> dict[str, float | None]:
    """Compute the exact ROC AUC for each score column.

    AUC is the probability that a positive row scores higher than a negative row, with ties
    counting as half. It is None unless both classes are present.
    """
    counts_by_score = (
        df.unpivot(label_col, list(score_cols), "name", "score")
        .groupBy("name", "score")
        .agg(
            count_if(label_col).cast("double").alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    aucs = (
        with_running_total(
            counts_by_score, "name", ["score"], "negatives", "negatives_so_far"
        )
        .groupBy("name")
        .agg(
            safe_divide(
                F.sum(concordant_pairs), F.sum("positives") * F.sum("negatives")
            )
        )
    )
    return dict.fromkeys(score_cols) | dict(aucs.collect())
