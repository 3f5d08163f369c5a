"""Maintenance jobs that modify existing warehouse data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.amounts import total
from lapsewise.functions.cycles import cycle_end, latest_order, stated_cycle
from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators.keys import KeySet
from lapsewise.operators.labels import churn_status_on
from lapsewise.operators.quality import revenue_column
from lapsewise.plans.install import create_scratch_warehouse
from lapsewise.plans.maintenance import archive_staging
from lapsewise.plans.restatement import (
    loaded_within,
    merge_aliases,
    remap_cycles,
    roll_back,
)
from lapsewise.queries.dates import RUN_TIME, SNAPSHOT
from lapsewise.session import checkpoint_to_shared_dir, run_concurrently
from lapsewise.sources.extracts import read_extract, read_star
from lapsewise.sources.tables import (
    ENTITIES,
    FACT_ORDERS,
    PROVIDER_SEGMENTATION,
    STAGING_TABLES,
    STAR_TABLES,
    Entity,
)
from lapsewise.sources.warehouse import Warehouse


def archive_merged_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2025, 11, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Archive merged staging rows loaded before ``cutoff`` and return each row's location."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAGING_TABLES)
    star = read_star(spark, data_dir)
    run_concurrently(
        spark, (partial(archive_staging, warehouse, star, e, cutoff) for e in ENTITIES)
    )

    def get_row_locations(entity: Entity) -> DataFrame:
        staged, archived = (
            warehouse.read(table).withColumn("place", F.lit(location))
            for location, table in (
                ("staging", entity.staging),
                ("archive", entity.archive),
            )
        )
        return staged.union(archived).select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.id_column).alias("record_id"),
            "provider_id",
            F.col(entity.date_column).alias("business_date"),
            "load_timestamp",
            "place",
        )

    return DataFrame.union(*map(get_row_locations, ENTITIES))


def rollback_bad_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2025, 11, 9, tzinfo=timezone.utc),
    until: datetime = datetime(2025, 11, 16, tzinfo=timezone.utc),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Roll back loads in a time range, re-merge, and report row counts per fact table and month."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES, *STAGING_TABLES)
    roll_back(warehouse, since, until, run_time)
    is_bad_load = loaded_within("dw_load_timestamp", since, until)
    original_facts = {
        entity: read_extract(spark, data_dir, entity.fact) for entity in ENTITIES
    }
    return DataFrame.union(
        *(
            _rollback_report(warehouse, e, original_facts[e], is_bad_load)
            for e in original_facts
        )
    )


def _rollback_report(
    warehouse: Warehouse, entity: Entity, before_df: DataFrame, is_bad_load: Column
) -> DataFrame:
    after_df = warehouse.read(entity.fact)
    key = entity.fact.key
    deleted_keys = KeySet(before_df.filter(is_bad_load).select(*key), key).absent_from(
        before_df.filter(~is_bad_load)
    )
    resent_df = KeySet(checkpoint_to_shared_dir(deleted_keys), key).keep(after_df)
    kind = F.col("kind")
    tagged_df = (
        before_df.withColumn("kind", F.when(is_bad_load, "removed").otherwise("stayed"))
        .union(after_df.withColumn("kind", F.lit("after")))
        .union(resent_df.withColumn("kind", F.lit("resent")))
    )
    removed_count, retained_count, after_count = (
        F.count_if(kind == k) for k in ("removed", "stayed", "after")
    )
    report_df = tagged_df.groupBy(
        truncate_to_month(entity.date_column).alias("month")
    ).agg(
        (removed_count + retained_count).alias("rows_before"),
        removed_count.alias("rows_removed"),
        (after_count - retained_count).alias("rows_inserted"),
        F.count_if(kind == "resent").alias("rows_resent"),
        after_count.alias("rows_after"),
        total(F.when(kind == "after", revenue_column(entity))).alias("revenue_after"),
    )
    return report_df.select(F.lit(entity.fact.name).alias("table_name"), "*")


def remap_order_cycles(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle_of: Callable[[Column], Column] = stated_cycle,
    snapshot: date = SNAPSHOT,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply a new cycle mapping to orders, reports and a snapshot; return affected providers."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES)
    remap_cycles(warehouse, cycle_of, run_time, [snapshot])
    providers, _, original_orders = read_star(spark, data_dir)

    def build_cycle_aggs(suffix: str) -> list[Column]:
        return [
            latest_order()["subscription_cycle_months"].alias(f"cycle_{suffix}"),
            cycle_end(latest_order(F.col("order_date") <= snapshot)).alias(
                f"cycle_end_{suffix}"
            ),
        ]

    changed_count = F.count_if(
        cycle_of(F.col("order_type")) != F.col("subscription_cycle_months")
    )
    before_df = original_orders.groupBy("provider_id").agg(
        changed_count.alias("orders_changed"), *build_cycle_aggs("before")
    )
    after_df = (
        warehouse.read(FACT_ORDERS)
        .groupBy("provider_id")
        .agg(*build_cycle_aggs("after"))
    )
    suffixes = ("before", "after")
    return (
        before_df.filter(F.col("orders_changed") > 0)
        .join(after_df, "provider_id")
        .join(providers, "provider_id", "left_semi")
        .select(
            "provider_id",
            "orders_changed",
            *(
                f"{name}_{suffix}"
                for name in ("cycle", "cycle_end")
                for suffix in suffixes
            ),
            churn_status_on(snapshot, end="cycle_end_before").alias("status_before"),
            churn_status_on(snapshot, end="cycle_end_after").alias("status_after"),
        )
    )


def merge_provider_aliases(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = SNAPSHOT,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge provider aliases into their canonical IDs and return restated totals per provider."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES)
    merge_aliases(warehouse, run_time, [snapshot])
    return warehouse.read(PROVIDER_SEGMENTATION).select(
        "provider_id",
        "payments_count",
        "revenue_total",
        "orders_count",
        "last_order_date",
    )
