"""Evaluation metrics for churn predictions on held-out labels."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import create_small_dataframe


def _compute_roc_auc(predictions_df: DataFrame, score_col: str) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="churn_label", numBins=0
    )
    return evaluator.evaluate(
        predictions_df.select(F.col(score_col).cast("double"), "churn_label")
    )


def accuracy_report(predictions_df: DataFrame, training_churn_rate: float) -> DataFrame:
    """Compare the model's mean squared error and ROC AUC with two naive baselines.

    One always predicts the training churn rate. The other ranks providers by days since their
    last order, which gives an ROC AUC but no probability.
    """
    label = F.col("churn_label")
    provider_count, has_both_labels, model_mse, constant_mse = predictions_df.agg(
        F.count("*"),
        F.min(label) != F.max(label),
        F.avg((label - F.col("churn_probability")) ** 2),
        F.avg((label - training_churn_rate) ** 2),
    ).first()
    model_auc = constant_auc = recency_auc = None
    if has_both_labels:
        model_auc = _compute_roc_auc(predictions_df, "churn_probability")
        recency_auc = _compute_roc_auc(predictions_df, "days_since_last_order")
        constant_auc = 0.5
    return create_small_dataframe(
        predictions_df.sparkSession,
        [
            ("model", provider_count, model_mse, model_auc),
            ("training_churn_rate", provider_count, constant_mse, constant_auc),
            ("days_since_last_order", provider_count, None, recency_auc),
        ],
        "predictor string, providers bigint, mean_squared_error double, roc_area double",
    )


def calibration(predictions_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn in equal-width bins with lower bound ``risk_from``."""
    bin_index = F.least(
        F.floor(F.col("churn_probability") * num_bins), F.lit(num_bins - 1)
    )
    return predictions_df.groupBy((bin_index / num_bins).alias("risk_from")).agg(
        F.count("*").alias("providers"),
        F.sum("churn_label").alias("churned"),
        F.avg("churn_probability").alias("predicted_rate"),
        F.avg("churn_label").alias("observed_rate"),
    )
