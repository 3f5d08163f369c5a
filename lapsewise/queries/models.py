"""Model training, evaluation and scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models import churn
from lapsewise.models.clusters import cluster_providers
from lapsewise.models.drift import feature_drift
from lapsewise.models.evaluation import calibration
from lapsewise.operators.features import scoring_features, training_history
from lapsewise.operators.labels import CYCLE_END
from lapsewise.operators.marts import segmentation
from lapsewise.plans import scoring
from lapsewise.plans.full_run import run_scoring
from lapsewise.plans.install import create_scratch_warehouse
from lapsewise.queries import dates
from lapsewise.sources.extracts import read_extract, read_star
from lapsewise.sources.tables import (
    CHURN_SCORES,
    LANDING_FILES,
    STAGING_TABLES,
    STAR_TABLES,
    Star,
)
from lapsewise.sources.warehouse import Warehouse

_MODEL_VERSION = dates.SNAPSHOT.isoformat()


def _build_training_history(star: Star) -> DataFrame:
    return training_history(
        star, dates.MONTHLY_SNAPSHOTS, dates.RUN_TIME, dates.SNAPSHOT
    )


def churn_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline logistic regression on the monthly snapshots and return its weights."""
    return churn.fit_baseline_weights(
        _build_training_history(read_star(spark, data_dir))
    )


def _run_backtest(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    star = read_star(spark, data_dir)
    return scoring.backtest(
        warehouse, star, dates.MONTHLY_SNAPSHOTS, cutoff, dates.SNAPSHOT, dates.RUN_TIME
    )


def churn_model_backtest(
    spark: SparkSession, data_dir: str, *, cutoff: date = dates.PAST_SNAPSHOT
) -> DataFrame:
    """Train and score as of ``cutoff``, returning predictions alongside the observed labels."""
    predictions = _run_backtest(spark, data_dir, cutoff)
    return predictions.select("provider_id", "churn_label", "churn_probability")


def churn_model_calibration(
    spark: SparkSession, data_dir: str, *, cutoff: date = dates.PAST_SNAPSHOT
) -> DataFrame:
    """Check backtest calibration by comparing predicted and observed churn per probability bin."""
    return calibration(_run_backtest(spark, data_dir, cutoff))


def _build_scored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    star = read_star(spark, data_dir)
    scoring.train_model(warehouse, _build_training_history(star), _MODEL_VERSION)
    scoring.score_providers(
        warehouse, star, _MODEL_VERSION, dates.SCORING_DATE, dates.RUN_TIME
    )
    return warehouse


def churn_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn model, then load it to score every provider."""
    scores = _build_scored_warehouse(spark, data_dir).read(CHURN_SCORES)
    return scores.select(*CHURN_SCORES.key, CYCLE_END, "churn_probability")


def churn_score_reasons(
    spark: SparkSession, data_dir: str, *, at_risk_from: float = 0.5, most: int = 3
) -> DataFrame:
    """Return the top drivers of each at-risk provider's saved score and if it can be retained."""
    warehouse = _build_scored_warehouse(spark, data_dir)
    return scoring.explain_scores(
        warehouse, _MODEL_VERSION, dates.SCORING_DATE, at_risk_from, most
    )


def landing_to_churn_scores(
    spark: SparkSession, data_dir: str, *, run_date: date = dates.TODAY
) -> DataFrame:
    """Train and save a model on the input star schema, then run daily ingest, merge and scoring."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES, *STAGING_TABLES)
    scoring.train_model(
        warehouse, _build_training_history(read_star(spark, data_dir)), _MODEL_VERSION
    )
    run_scoring(
        warehouse,
        read_extract(spark, data_dir, LANDING_FILES),
        _MODEL_VERSION,
        run_date,
    )
    return warehouse.read(CHURN_SCORES)


def churn_feature_drift(
    spark: SparkSession, data_dir: str, *, snapshot: date = dates.SNAPSHOT
) -> DataFrame:
    """Measure each feature's drift from its training distribution as of ``snapshot``."""
    star = read_star(spark, data_dir)
    scoring_df = scoring_features(star, snapshot, dates.RUN_TIME).filter(
        "last_order_date IS NOT NULL"
    )
    return feature_drift(
        _build_training_history(star), scoring_df, churn.INPUT_FEATURES
    )


def provider_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    num_clusters: int = 5,
    today: date = dates.TODAY,
) -> DataFrame:
    """Cluster providers by cycle, revenue, cost, profit and recency."""
    return cluster_providers(
        segmentation(read_star(spark, data_dir), today), num_clusters
    )
