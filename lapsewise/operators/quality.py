"""Data quality checks for constraints and assumptions that the warehouse does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.amounts import TOTAL_TYPE, coalesce_zero, total
from lapsewise.functions.cycles import UNMAPPED_CYCLE, parse_cycle_months
from lapsewise.functions.dates import days_between, truncate_to_month, utc_date
from lapsewise.operators.keys import KeySet
from lapsewise.operators.marts import PROVIDER_MONTH, monthly_orders, monthly_payments
from lapsewise.operators.merges import find_duplicate_ids
from lapsewise.operators.skew import min_row
from lapsewise.session import checkpoint_to_shared_dir
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import Entity


def revenue_column(entity: Entity) -> Column:
    """Return a fact row's revenue: ``total_amount`` for payments, null for orders."""
    has_amounts = "total_amount" in entity.fact.columns
    return F.col("total_amount") if has_amounts else F.lit(None).cast(TOTAL_TYPE)


def find_key_violations(fact: DataFrame, entity: Entity) -> DataFrame:
    """Return ids with multiple rows. One version means exact duplicates; more means a conflict.

    Duplicates are detected from the ids alone, so only their rows are compared in full.
    """
    duplicate_keys = KeySet(
        checkpoint_to_shared_dir(find_duplicate_ids(fact, entity)), entity.fact.key
    )
    return (
        duplicate_keys.keep(fact)
        .groupBy(entity.id_column, *entity.value_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("dw_load_timestamp").alias("first_loaded"),
            F.max("dw_load_timestamp").alias("last_loaded"),
        )
        .groupBy(F.col(entity.id_column).alias("key_value"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .filter(F.col("row_count") > 1)
        .select(F.lit(entity.fact.name).alias("table_name"), "*")
    )


def find_orphan_providers(
    fact: DataFrame, providers: DataFrame, entity: Entity
) -> DataFrame:
    """Return providers with facts but no dimension row. Reports and training exclude them."""
    return (
        fact.groupBy("provider_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min(entity.date_column).alias("first_date"),
            F.max(entity.date_column).alias("last_date"),
            total(revenue_column(entity)).alias("revenue"),
        )
        .join(providers, "provider_id", "left_anti")
        .select(F.lit(entity.fact.name).alias("table_name"), "*")
    )


def find_unbalanced_payments(payments: DataFrame) -> DataFrame:
    """Return payments where total != copay + insurance or profit != total - cost."""
    revenue = F.col("total_amount")
    total_gap = revenue - (F.col("copay_amount") + F.col("insurance_amount"))
    profit_gap = F.col("profit_amount") - (revenue - F.col("cost_amount"))
    return payments.filter((total_gap != 0) | (profit_gap != 0)).select(
        "payment_id",
        "provider_id",
        "payment_date",
        total_gap.cast(TOTAL_TYPE).alias("total_gap"),
        profit_gap.cast(TOTAL_TYPE).alias("profit_gap"),
    )


def check_cycle_mappings(orders: DataFrame) -> DataFrame:
    """Validate each order type's stored cycle against the months parsed from its text."""
    cycle = F.col("subscription_cycle_months")
    mapping_status = (
        F.when(cycle == UNMAPPED_CYCLE, "unmapped")
        .when(cycle == F.col("stated_months"), "agrees")
        .otherwise("suspect")
    )
    return (
        orders.groupBy("order_type", cycle)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("provider_id").alias("providers"),
        )
        .withColumn("stated_months", parse_cycle_months(F.col("order_type")))
        .withColumn("verdict", mapping_status)
    )


def reconcile_staging(staged: DataFrame, fact: DataFrame, entity: Entity) -> DataFrame:
    """Count staged rows by month as merged, pending or ignored (id stored with different values).

    The tables are unioned and grouped rather than joined, so duplicates cannot cause fan-out.
    """
    key = entity.id_column
    columns = [entity.id_column, *entity.value_columns]
    stored = KeySet(staged, [key]).keep(fact.select(columns))
    combined = staged.select(*columns, F.lit(False).alias("is_stored")).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )
    versions = combined.groupBy(columns).agg(
        F.count_if(~F.col("is_stored")).alias("staged"),
        F.bool_or("is_stored").alias("is_stored"),
    )
    id_months = versions.groupBy(
        key, truncate_to_month(entity.date_column).alias("month")
    ).agg(
        F.sum("staged").alias("staged"),
        F.sum(F.when(F.col("is_stored"), F.col("staged")).otherwise(0)).alias("merged"),
        F.bool_or("is_stored").alias("is_stored"),
    )
    pending_count = F.sum(F.when(F.col("id_is_known"), 0).otherwise(F.col("staged")))
    return (
        id_months.withColumn(
            "id_is_known", F.max("is_stored").over(Window.partitionBy(key))
        )
        .filter(F.col("staged") > 0)
        .groupBy("month")
        .agg(
            F.sum("staged").alias("staged_rows"),
            F.sum("merged").alias("merged_rows"),
            pending_count.alias("pending_rows"),
            (F.sum("staged") - F.sum("merged") - pending_count).alias("ignored_rows"),
        )
        .select(F.lit(entity.name).alias("entity"), "*")
    )


def normalize_arrivals(df: DataFrame, table: Table, entity: Entity) -> DataFrame:
    """Project staging or fact rows onto a common schema with load time and arrival lag in days."""
    timestamp_column = (
        "load_timestamp" if table == entity.staging else "dw_load_timestamp"
    )
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(timestamp_column).alias("loaded_at"),
        F.col(entity.id_column).alias("id"),
        "provider_id",
        truncate_to_month(entity.date_column).alias("month"),
        days_between(entity.date_column, utc_date(timestamp_column)).alias("lag_days"),
    )


def summarize_loads(arrivals: DataFrame) -> DataFrame:
    """Return counts and lag range per table and load time from ``normalize_arrivals`` output.

    Ids, providers and months are counted separately. Their combined cardinality is close to the
    row count, and a task would hold another copy of each combination for every distinct count.
    """
    load_keys = ["table_name", "loaded_at"]
    id_counts = arrivals.groupBy(load_keys).agg(
        F.count_distinct("id").alias("distinct_ids")
    )
    provider_counts = arrivals.groupBy(load_keys).agg(
        F.count_distinct("provider_id").alias("providers")
    )
    load_stats = (
        arrivals.groupBy(*load_keys, "month")
        .agg(
            F.count("*").alias("row_count"),
            F.min("lag_days").alias("min_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .groupBy(load_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("month").alias("months_touched"),
            F.min("min_lag_days").alias("min_lag_days"),
            F.max("max_lag_days").alias("max_lag_days"),
        )
    )
    return load_stats.join(
        id_counts.join(provider_counts, load_keys), load_keys
    ).select(
        *load_keys,
        "row_count",
        "distinct_ids",
        "providers",
        "months_touched",
        "min_lag_days",
        "max_lag_days",
    )


def compute_completeness_by_lag(arrivals: DataFrame) -> DataFrame:
    """Return the cumulative share of rows per table and lag from ``normalize_arrivals`` output.

    This shows how many days to wait before a snapshot's features stop changing.
    """
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("lag_days"))
    return (
        arrivals.groupBy("table_name", "lag_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("row_count").over(table_window)
        )
    )


def compute_revenue_inflation(payments: DataFrame) -> DataFrame:
    """Split reported monthly revenue between each id's first row and its duplicates."""
    month = truncate_to_month("payment_date").alias("month")
    reported = payments.groupBy(month).agg(
        F.count("*").alias("row_count"),
        coalesce_zero(total("total_amount")).alias("reported_revenue"),
    )
    deduplicated = (
        payments.groupBy("payment_id")
        .agg(
            min_row("dw_load_timestamp", "payment_date", "total_amount").alias(
                "original"
            )
        )
        .select("original.*")
        .groupBy(month)
        .agg(
            F.count("*").alias("originals"),
            total("total_amount").alias("clean_revenue"),
        )
    )
    clean_revenue = coalesce_zero("clean_revenue")
    return reported.join(deduplicated, "month", "left").select(
        "month",
        "row_count",
        (F.col("row_count") - coalesce_zero("originals")).alias("surplus_rows"),
        "reported_revenue",
        (F.col("reported_revenue") - clean_revenue)
        .cast(TOTAL_TYPE)
        .alias("surplus_revenue"),
        clean_revenue.alias("clean_revenue"),
    )


def compute_cycle_coverage(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Break down monthly revenue by cycle analysis coverage: covered, no order or unmapped cycle."""
    coverage = (
        F.when(F.col("cycle_months").isNull(), "no_order")
        .when(F.col("cycle_months") > UNMAPPED_CYCLE, "covered")
        .otherwise("unmapped_cycle")
    )
    return (
        monthly_payments(payments)
        .join(monthly_orders(orders), PROVIDER_MONTH, "left")
        .groupBy("month", coverage.alias("coverage"))
        .agg(
            F.count("*").alias("providers"),
            F.count_if("has_several_cycles").alias("ambiguous_providers"),
            F.sum("payment_rows").alias("payment_rows"),
            coalesce_zero(total("revenue_total")).alias("revenue"),
        )
    )


def count_rows_by_month(df: DataFrame, table: Table) -> DataFrame:
    """Count rows and providers by business month, which is null if there is no date partition."""
    date_columns = [
        partition.source for partition in table.partitions if partition.type == "date"
    ]
    month = (
        truncate_to_month(date_columns[0]) if date_columns else F.lit(None).cast("date")
    )
    return (
        df.groupBy(month.alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("provider_id").alias("providers"),
        )
        .select(F.lit(table.name).alias("table_name"), "*")
    )
