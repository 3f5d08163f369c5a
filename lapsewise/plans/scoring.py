"""Train, save, apply and backtest the churn model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.models import churn
from lapsewise.models.evaluation import accuracy_report
from lapsewise.operators.features import (
    scoring_features,
    training_history,
    training_slice,
)
from lapsewise.session import checkpoint_to_shared_dir
from lapsewise.sources.tables import BACKTEST_REPORTS, CHURN_SCORES, Star
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_scoring_snapshot_date(run_date: date) -> date:
    """Return the day before ``run_date``, the latest day whose data can be complete."""
    return run_date - timedelta(days=1)


def train_model(warehouse: Warehouse, training_data: DataFrame, version: str) -> None:
    """Fit the churn model and save it as ``version``, which must not already exist."""
    churn.fit(training_data).save(warehouse.location("models", version))


def load_model(warehouse: Warehouse, version: str) -> PipelineModel:
    """Load a saved version of the churn model."""
    return PipelineModel.load(warehouse.location("models", version))


def score_providers(
    warehouse: Warehouse, star: Star, version: str, run_date: date, run_time: datetime
) -> None:
    """Score every provider's churn risk with a saved model, overwriting the snapshot's scores."""
    snapshot = get_scoring_snapshot_date(run_date)
    features = scoring_features(star, snapshot, run_time)
    scores = churn.predict(
        load_model(warehouse, version), features, *CHURN_SCORES.columns[:-1]
    )
    warehouse.replace(CHURN_SCORES, scores, snapshot_date=[snapshot])


def explain_scores(
    warehouse: Warehouse,
    version: str,
    run_date: date,
    threshold: float = 0.5,
    top_n: int = 3,
) -> DataFrame:
    """Explain a run's scores at or above ``threshold``, using the saved model and features."""
    scores = warehouse.read(
        CHURN_SCORES, snapshot_date=[get_scoring_snapshot_date(run_date)]
    )
    features = scores.filter(F.col("churn_probability") >= threshold).drop(
        "churn_probability"
    )
    return churn.explain_predictions(
        load_model(warehouse, version), features, threshold, top_n
    )


def backtest(
    warehouse: Warehouse,
    star: Star,
    snapshots: Sequence[date],
    cutoff: date,
    observed_through: date,
    run_time: datetime,
) -> DataFrame:
    """Run an out-of-time backtest on the snapshot at ``cutoff``.

    To avoid leakage, the model is trained on the earlier ``snapshots``, using only labels known by
    the cutoff. Returns the predictions with their true labels, and writes the accuracy report.
    """
    train_snapshots = [snapshot for snapshot in snapshots if snapshot < cutoff]
    train_set = churn.prepare_examples(
        training_history(star, train_snapshots, run_time, observed_through=cutoff)
    )
    churn_rate = train_set.agg(F.avg("churn_label")).first()[0]
    model = churn.fit_scoring_model(train_set)
    test_set = training_slice(star, cutoff, run_time, observed_through)
    predictions = checkpoint_to_shared_dir(
        churn.predict(
            model, test_set, "provider_id", "churn_label", "days_since_last_order"
        )
    )
    baseline = churn.DEFAULT_CHURN_PROBABILITY if churn_rate is None else churn_rate
    report = accuracy_report(predictions, baseline).withColumn(
        "snapshot_date", F.lit(cutoff)
    )
    warehouse.replace(BACKTEST_REPORTS, report, snapshot_date=[cutoff])
    log.info("Backtest at %s: %s", cutoff, report.collect())
    return predictions
