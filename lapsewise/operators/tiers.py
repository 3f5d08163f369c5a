"""Exact quantile tiers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.amounts import TOTAL_TYPE, signed_log

# Values are ranked within log-scale buckets about 0.02% wide. The full decimal(38,2) range yields
# fewer than 700,000 buckets, so summing their sizes is cheap regardless of row count.
_BUCKETS_PER_LOG_UNIT = 4096


def compute_tier_lower_bounds(
    df: DataFrame, columns: Sequence[str], num_tiers: int
) -> DataFrame:
    """Return the minimum value for each ``measure`` and non-empty ``tier``.

    A value's tier is 1 + floor(num_tiers * b / n), where b of the n non-null values are smaller.
    b is the count of values in lower buckets plus the count of smaller values in the same bucket.
    """
    value_counts = (
        df.select(*(F.col(column).cast(TOTAL_TYPE) for column in columns))
        .unpivot([], list(columns), "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .count()
        .withColumn("slice", F.floor(signed_log("value") * _BUCKETS_PER_LOG_UNIT))
    )
    measure_window = Window.partitionBy("measure")
    bucket_offsets = (
        value_counts.groupBy("measure", "slice")
        .agg(F.sum("count").alias("size"))
        .select(
            "measure",
            "slice",
            (F.sum("size").over(measure_window.orderBy("slice")) - F.col("size")).alias(
                "lower"
            ),
            F.sum("size").over(measure_window).alias("n"),
        )
    )
    bucket_window = Window.partitionBy("measure", "slice").orderBy("value")
    return (
        value_counts.withColumn(
            "below", F.sum("count").over(bucket_window) - F.col("count")
        )
        .join(bucket_offsets, ["measure", "slice"])
        .groupBy(
            "measure", F.expr(f"1 + {num_tiers} * (lower + below) DIV n").alias("tier")
        )
        .agg(F.min("value").alias("floor"))
    )


def with_tiers(
    df: DataFrame, tier_columns: Mapping[str, str], num_tiers: int = 4
) -> DataFrame:
    """Add a tier column for each measure, e.g. ``{"revenue_tier": "revenue_total"}``.

    Equal values share a tier, and null values get a null tier. ``df`` is scanned twice.
    """
    lower_bounds = compute_tier_lower_bounds(
        df, list(tier_columns.values()), num_tiers
    ).collect()
    null_tier = F.lit(None).cast("bigint")
    tier_exprs = {}
    for name, measure in tier_columns.items():
        thresholds = sorted(
            ((r.tier, r.floor) for r in lower_bounds if r.measure == measure),
            reverse=True,
        )
        cases = (
            F.when(F.col(measure) >= lower_bound, tier)
            for tier, lower_bound in thresholds
        )
        tier_exprs[name] = F.coalesce(*cases, null_tier)
    return df.withColumns(tier_exprs)
