"""Feature drift between the training data and the scoring data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.amounts import RATIO_TYPE, signed_log
from lapsewise.session import checkpoint_to_shared_dir

_DATASET_NAMES = ("training", "scoring")
_DECILES = 10

# Rank values in log-scale bands about 1% wide, so no single task has to sort a whole feature.
_BANDS_PER_LOG = 100


def feature_drift(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned by exact training deciles.

    Duplicate bin edges are merged, and 0.5 is added to every bin count in both datasets to keep
    the PSI finite for empty bins. A PSI above 0.25 is commonly read as a major shift. The result
    is empty if either dataset is empty.
    """
    counts_df = _with_deciles(
        checkpoint_to_shared_dir(_value_counts(training_df, scoring_df, features))
    )
    # Always include the bin above the last edge, even if it is empty.
    binned_df = counts_df.withColumn(
        "bin", F.explode(F.array_distinct(F.array("decile", F.lit(_DECILES - 1))))
    )
    in_bin = (F.col("bin") == F.col("decile")).cast("int")
    bin_totals_df = binned_df.groupBy("feature", "bin").agg(
        *(F.sum(in_bin * F.col(dataset)).alias(dataset) for dataset in _DATASET_NAMES),
        *(
            F.sum(in_bin * F.col(dataset) * F.col("value").cast("double")).alias(
                f"{dataset}_sum"
            )
            for dataset in _DATASET_NAMES
        ),
    )
    training_share, scoring_share = (
        (F.col(dataset) + 0.5)
        / F.sum(F.col(dataset) + 0.5).over(Window.partitionBy("feature"))
        for dataset in _DATASET_NAMES
    )
    return (
        bin_totals_df.withColumn(
            "term",
            (scoring_share - training_share) * F.log(scoring_share / training_share),
        )
        .groupBy("feature")
        .agg(
            *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in _DATASET_NAMES),
            *(
                F.expr(f"try_divide(sum({dataset}_sum), sum({dataset})) {dataset}_mean")
                for dataset in _DATASET_NAMES
            ),
            F.count("*").alias("bins"),
            F.sum("term").alias("stability_index"),
        )
        .filter("training_rows > 0 AND scoring_rows > 0")
    )


def _value_counts(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count the training and scoring rows for each distinct value of each feature."""
    feature_cols = [F.col(feature).cast(RATIO_TYPE) for feature in features]
    tagged_training_df, tagged_scoring_df = (
        df.select(*feature_cols, F.lit(dataset).alias("side"))
        for dataset, df in zip(_DATASET_NAMES, (training_df, scoring_df), strict=True)
    )
    return (
        tagged_training_df.union(tagged_scoring_df)
        .unpivot("side", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *(
                F.count_if(F.col("side") == dataset).alias(dataset)
                for dataset in _DATASET_NAMES
            )
        )
    )


def _with_deciles(counts_df: DataFrame) -> DataFrame:
    """Add ``decile``: how many of the nine training decile edges are strictly below the value."""
    banded_df = counts_df.withColumn(
        "band", F.floor(signed_log("value") * _BANDS_PER_LOG)
    )
    feature_window = Window.partitionBy("feature")
    band_offsets_df = (
        banded_df.groupBy("feature", "band")
        .agg(F.sum("training").alias("rows"))
        .select(
            "feature",
            "band",
            (F.sum("rows").over(feature_window.orderBy("band")) - F.col("rows")).alias(
                "below_band"
            ),
            F.sum("rows").over(feature_window).alias("all_rows"),
        )
    )
    band_running_count = F.sum("training").over(
        Window.partitionBy("feature", "band").orderBy("value")
    )
    decile_sql = f"least({_DECILES} * below DIV greatest(all_rows, 1), {_DECILES - 1})"
    return (
        banded_df.join(band_offsets_df, ["feature", "band"])
        .withColumn(
            "below", F.col("below_band") + band_running_count - F.col("training")
        )
        .withColumn("decile", F.expr(decile_sql))
    )
