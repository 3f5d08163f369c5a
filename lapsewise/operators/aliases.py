"""Detect and resolve provider ids that differ only in case or surrounding spaces."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.amounts import coalesce_zero, total
from lapsewise.functions.cycles import CHURN_WINDOW_DAYS, cycle_end, latest_order
from lapsewise.operators.keys import KeySet
from lapsewise.operators.skew import salted_join
from lapsewise.session import checkpoint_to_shared_dir
from lapsewise.sources.tables import Star


def provider_aliases(
    star: Star, snapshot: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Find ids that collide after trimming and lowercasing, with their row counts and revenue.

    ``main_id`` is the group's canonical id: the one with the most fact rows. An id that has
    churned on its own while its group has not is a false positive.
    """
    payment_stats_df = star.payments.groupBy("provider_id").agg(
        F.count("*").alias("payment_rows"), total("total_amount").alias("revenue")
    )
    order_stats_df = star.orders.groupBy("provider_id").agg(
        F.count("*").alias("order_rows"),
        latest_order(F.col("order_date") <= snapshot).alias("own_order"),
    )
    provider_stats_df = checkpoint_to_shared_dir(
        star.providers.select("provider_id")
        .unionByName(payment_stats_df, allowMissingColumns=True)
        .unionByName(order_stats_df, allowMissingColumns=True)
        .groupBy("provider_id")
        .agg(
            coalesce_zero(F.max("payment_rows")).alias("payment_rows"),
            coalesce_zero(F.max("order_rows")).alias("order_rows"),
            coalesce_zero(F.max("revenue")).alias("revenue"),
            F.max("own_order").alias("own_order"),
        )
        .withColumn("folded", F.lower(F.trim("provider_id")))
    )
    sort_key = F.struct(-F.col("payment_rows") - F.col("order_rows"), "provider_id")
    groups_df = provider_stats_df.groupBy("folded").agg(
        F.count("*").alias("spellings"),
        F.min(sort_key)["provider_id"].alias("main_id"),
        F.max("own_order").alias("group_order"),
    )

    def has_churned(order_col: str) -> Column:
        return (
            F.date_add(cycle_end(F.col(order_col)), window_days) <= snapshot
        ).eqNullSafe(True)

    return provider_stats_df.join(
        groups_df.filter(F.col("spellings") > 1), "folded"
    ).select(
        "provider_id",
        "main_id",
        "payment_rows",
        "order_rows",
        "revenue",
        has_churned("own_order").alias("churned_alone"),
        has_churned("group_order").alias("churned_together"),
    )


def resolve_provider_aliases(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Replace each ``provider_id`` found in ``aliases_df`` with its canonical ``main_id``."""
    alias_keys = KeySet(aliases_df, ["provider_id"])
    id_mapping_df = aliases_df.select("provider_id", "main_id")
    matched_df = salted_join(
        alias_keys.keep(df), id_mapping_df, ["provider_id"], "inner"
    )
    resolved_df = matched_df.withColumn("provider_id", F.col("main_id")).drop("main_id")
    return alias_keys.drop(df).unionByName(resolved_df)
