"""Churn models fitted on the training table: an interpretable baseline and the scoring model."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.features import WINDOW_FEATURES
from lapsewise.operators.labels import churn_status_on
from lapsewise.session import checkpoint_to_shared_dir, create_small_dataframe

log = logging.getLogger(__name__)

INPUT_FEATURES = ("days_since_last_order", "last_cycle_months", *WINDOW_FEATURES)

# The scoring model uses the input features plus the days elapsed since the last cycle ended.
# A linear model cannot derive that feature itself, and it is the strongest predictor of churn.
_DAYS_OVERDUE_SQL = (
    "greatest(days_since_last_order - ceil(last_cycle_months * 365.25 / 12), 0)"
)
SCORING_MODEL_FEATURES = (*INPUT_FEATURES, "days_overdue")

# Fallback prediction when the training data does not contain both classes.
DEFAULT_CHURN_PROBABILITY = 0.5

# L2 penalties. Spark minimises the mean log loss plus penalty / 2 times the sum of squared weights.
_BASELINE_PENALTY = 0.01
_SCORING_PENALTY = 0.001


def prepare_examples(training_df: DataFrame) -> DataFrame:
    """Select and checkpoint the label and input features, since fitting reads them many times."""
    return checkpoint_to_shared_dir(
        training_df.select(
            "churn_label", *(F.col(c).cast("double") for c in INPUT_FEATURES)
        )
    )


def _has_both_labels(training_df: DataFrame) -> bool:
    return (
        training_df.agg(F.min("churn_label") != F.max("churn_label")).first()[0] is True
    )


def _build_regression_stages(input_cols: list[str], reg_param: float) -> list:
    return [
        VectorAssembler(inputCols=input_cols, outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol="features", withMean=True),
        LogisticRegression(
            labelCol="churn_label", regParam=reg_param, family="binomial"
        ),
    ]


def fit_baseline_weights(training_df: DataFrame) -> DataFrame:
    """Fit ridge logistic regression on standardised features and return its weights and intercept.

    Each weight is the change in the log-odds of churn per standard deviation of its feature. The
    result is empty unless both classes are present.
    """
    examples_df = prepare_examples(training_df)
    weights = []
    if _has_both_labels(examples_df):
        stages = _build_regression_stages(list(INPUT_FEATURES), _BASELINE_PENALTY)
        regression = Pipeline(stages=stages).fit(examples_df).stages[-1]
        weights += zip(
            INPUT_FEATURES, regression.coefficients.toArray().tolist(), strict=True
        )
        weights.append(("intercept", regression.intercept))
    return create_small_dataframe(
        training_df.sparkSession, weights, "term string, weight double"
    )


def fit(training_df: DataFrame) -> PipelineModel:
    """Fit the scoring model on rows of the training table."""
    return fit_scoring_model(prepare_examples(training_df))


def fit_scoring_model(examples_df: DataFrame) -> PipelineModel:
    """Fit logistic regression on the signed logarithms of ``SCORING_MODEL_FEATURES``.

    The log transform keeps a few very large providers from dominating the weights. The log-odds
    remain additive, so ``explain_predictions`` can decompose them by feature.
    """
    log_exprs = {
        f"log_{name}": f"signum({name}) * log1p(abs({name}))"
        for name in SCORING_MODEL_FEATURES
    }
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in log_exprs.items()
    )
    features_sql = f"SELECT *, {_DAYS_OVERDUE_SQL} AS days_overdue FROM __THIS__"
    log_transformer = SQLTransformer(
        statement=f"SELECT *, {select_list} FROM ({features_sql})"
    )
    if not _has_both_labels(examples_df):
        log.warning(
            "The training rows lack a label; observe them past their snapshots."
        )
        return PipelineModel([log_transformer])
    return Pipeline(
        stages=[
            log_transformer,
            *_build_regression_stages(list(log_exprs), _SCORING_PENALTY),
        ]
    ).fit(examples_df)


def _get_regression_stage(model: PipelineModel) -> LogisticRegressionModel | None:
    last_stage = model.stages[-1]
    return last_stage if isinstance(last_stage, LogisticRegressionModel) else None


def _apply_model(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    probability = F.lit(DEFAULT_CHURN_PROBABILITY)
    if _get_regression_stage(model):
        probability = vector_to_array(F.col("probability"))[1]
    has_orders = F.col("last_order_date").isNotNull()
    # The model rejects nulls, so fill them for scoring and restore the original values afterwards.
    imputed_df = features_df.withColumn("given", F.struct(*INPUT_FEATURES)).fillna(
        0, list(INPUT_FEATURES)
    )
    output_cols = {name: F.col("given")[name] for name in INPUT_FEATURES}
    output_cols["churn_probability"] = F.when(has_orders, probability)
    return model.transform(imputed_df).withColumns(output_cols)


def predict(model: PipelineModel, features_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` plus ``churn_probability``, which is null for providers without orders."""
    return _apply_model(model, features_df).select(*columns, "churn_probability")


def explain_predictions(
    model: PipelineModel,
    features_df: DataFrame,
    risk_threshold: float = 0.5,
    top_n: int = 3,
) -> DataFrame:
    """Return up to ``top_n`` features that raise each at-risk provider's score, ranked by impact.

    ``log_odds_lift`` is the feature's exact contribution to the log-odds difference between the
    provider and the average training row, whose feature value is ``typical_value``.
    ``can_be_kept`` is true unless ``status`` shows that the provider has already churned.
    """
    contributions, typical_values = [F.lit(0.0)] * len(
        SCORING_MODEL_FEATURES
    ), np.zeros(len(SCORING_MODEL_FEATURES))
    if regression := _get_regression_stage(model):
        scaled_features = vector_to_array(F.col("features"))
        weights = regression.coefficients.toArray().tolist()
        contributions = [
            scaled_features[index] * weight for index, weight in enumerate(weights)
        ]
        log_means = model.stages[-2].mean.toArray()
        typical_values = np.sign(log_means) * np.expm1(np.abs(log_means))
    reasons = (
        F.struct(
            contribution.alias("log_odds_lift"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.lit(typical_value).alias("typical_value"),
        )
        for name, contribution, typical_value in zip(
            SCORING_MODEL_FEATURES, contributions, typical_values.tolist(), strict=True
        )
    )
    positive_reasons = F.filter(
        F.array(*reasons), lambda reason: reason.log_odds_lift > 0
    )
    top_reasons = F.slice(F.sort_array(positive_reasons, asc=False), 1, top_n)
    return (
        _apply_model(model, features_df)
        .filter(F.col("churn_probability") >= risk_threshold)
        .withColumn("status", churn_status_on(F.col("snapshot_date")))
        .select("*", F.posexplode(top_reasons).alias("position", "reason"))
        .select(
            "provider_id",
            "snapshot_date",
            "expected_last_cycle_end_date",
            "status",
            (F.col("status") != "churned").alias("can_be_kept"),
            "churn_probability",
            (F.col("position").cast("bigint") + 1).alias("reason_rank"),
            "reason.feature",
            "reason.feature_value",
            "reason.typical_value",
            "reason.log_odds_lift",
        )
    )
