"""Predict late deliveries with logistic regression on features available at order time."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit

from cargolake.functions.business import is_on_time
from cargolake.functions.dates import to_calendar_date
from cargolake.functions.numbers import safe_divide, total
from cargolake.models.scoring import compute_roc_auc
from cargolake.operators.joins import lookup_join, with_known_size
from cargolake.silver.conformed import open_silver
from cargolake.sources.files import write_json
from cargolake.sources.lake import Layer
from cargolake.sources.scratch import new_scratch_folder, materialize
from cargolake.sources.tables import Tables

# All features are categorical, so missing or unseen values need no special handling.
FEATURES = {
    "mode": "modalidade_id",
    "state": "uf",
    "origin": "origem",
    "destination": "tipo_destino",
    "urgent": "fl_impreterivel",
    "scheduled": "fl_entrega_agendada",
    "client_size": "porte",
    "quarter": "quarter(dt_solicitacao)",
    "promised_weeks": "datediff(prazo_inicial_cliente, dt_solicitacao) DIV 7",
}

# Feature hashing maps every value to a coefficient without needing a vocabulary.
NUM_COEFFICIENTS = 1 << 16

# Precision of the Gaussian prior on each coefficient: effects above about 0.4 in log-odds need
# support from the data. The prior's influence decreases as the training set grows.
_PRIOR_PRECISION = 6.0


def late_delivery_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    split: date = date(2024, 1, 1),
    coefficients: int = NUM_COEFFICIENTS,
) -> DataFrame:
    """Train on orders requested before ``split`` and score later orders with a risk from 0 to 1.

    Scores are written to ``target`` along with ``_quality.json``, which compares the model's ROC
    AUC against a simple baseline: the historical late rate of each delivery mode.
    """
    orders = _load_order_features(open_silver(spark, source))
    is_train = to_calendar_date("dt_solicitacao") < lit(split)
    # Aggregate orders with identical features into weighted rows so fitting never rescans them.
    train_df = materialize(
        orders.filter(is_train & col("fl_late").isNotNull())
        .groupBy("modalidade_id", "traits")
        .agg(count("*").alias("orders"), count_if("fl_late").alias("late"))
    )
    order_count, late_count = train_df.agg(total("orders"), total("late")).first()
    test_df = orders.filter(~is_train)
    if 0 < late_count < order_count:
        scored = _fit_model(train_df, order_count, coefficients).transform(test_df)
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    else:
        scored = test_df.withColumn("risk", lit((late_count + 1) / (order_count + 2)))

    output_layer = Layer(spark, target or new_scratch_folder(spark, "late-risk"))
    output_layer.write(
        "late_risk", scored.select("ss", "modalidade_id", "fl_late", "risk")
    )
    scores = output_layer.read("late_risk")
    metrics = _quality(scores, train_df, usual_share=late_count / max(order_count, 1))
    write_json(
        spark,
        output_layer.location("_quality.json"),
        {"training_orders": order_count, **metrics},
    )
    return scores.select("ss", "fl_late", "risk")


def _load_order_features(silver: Tables) -> DataFrame:
    feature_cols = ("modalidade_id", "uf", "origem", "tipo_destino", "fl_impreterivel")
    orders = silver.read(
        "pedido",
        "ss",
        "organizacao_id",
        "dt_solicitacao",
        "fl_entrega_agendada",
        *feature_cols,
    )
    clients = silver.read("organizacao").selectExpr("id AS organizacao_id", "porte")
    feature_exprs = (
        expr(f"concat_ws('=', '{name}', string({sql}))")
        for name, sql in FEATURES.items()
    )
    return (
        lookup_join(orders, clients, "organizacao_id", "left", spread_by="ss")
        .join(
            silver.read("entrega", "ss", "prazo_inicial_cliente", "dt_entrega"),
            "ss",
            "left",
        )
        .select(
            "ss",
            "dt_solicitacao",
            "modalidade_id",
            array(*feature_exprs).alias("traits"),
            (~is_on_time()).alias("fl_late"),
        )
    )


def _fit_model(
    train_df: DataFrame, order_count: int, num_features: int
) -> PipelineModel:
    encoder = HashingTF(
        numFeatures=num_features, inputCol="traits", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="orders",
        regParam=_PRIOR_PRECISION / order_count,
        standardization=False,
    )
    weighted_df = train_df.selectExpr(
        "traits", "stack(2, 1, late, 0, orders - late) AS (label, orders)"
    )
    return PipelineModel(
        [encoder, regression.fit(encoder.transform(weighted_df.filter("orders > 0")))]
    )


def _quality(
    scores: DataFrame, train_df: DataFrame, usual_share: float
) -> dict[str, float | None]:
    late_rate_by_mode = train_df.groupBy("modalidade_id").agg(
        safe_divide(F.sum("late"), F.sum("orders")).alias("mode_share")
    )
    labelled = scores.filter(col("fl_late").isNotNull())
    scores_with_baseline = lookup_join(
        labelled,
        with_known_size(late_rate_by_mode),
        "modalidade_id",
        "left",
        spread_by="ss",
    ).fillna({"mode_share": usual_share})
    aucs = compute_roc_auc(scores_with_baseline, "fl_late", ["risk", "mode_share"])
    return {"model_auc": aucs["risk"], "baseline_auc": aucs["mode_share"]}
