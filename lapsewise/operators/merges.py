"""Determine which rows a merge inserts, updates or deletes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators.keys import KeySet
from lapsewise.operators.skew import min_row
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import Entity, Staging


def to_fact_schema(staged: DataFrame, entity: Entity) -> DataFrame:
    """Project staged rows onto the fact schema, preserving their staging load timestamp."""
    renamed = staged.withColumnRenamed("load_timestamp", "dw_load_timestamp")
    return renamed.select(entity.fact.columns)


def has_required_values(table: Table) -> Column:
    """Return a predicate that is true when all of the table's required columns are non-null."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in table.required_columns)
    )


def build_rejected_rows_report(df: DataFrame, entity: Entity) -> DataFrame:
    """Report rows with a null in any column required by the entity's fact table."""
    missing_columns = (
        F.when(F.isnull(column), column) for column in entity.fact.required_columns
    )
    return df.filter(~has_required_values(entity.fact)).select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.id_column).alias("key_value"),
        F.array_compact(F.array(*missing_columns)).alias("missing_columns"),
        F.to_json(F.struct(*entity.fact.columns), {"timeZone": "UTC"}).alias(
            "staged_row"
        ),
    )


def find_new_providers(
    staging: Staging, providers: DataFrame, run_time: datetime
) -> DataFrame:
    """Return a dimension row for each staged provider not yet in the dimension."""
    staged_ids = staging.payments.select("provider_id").union(
        staging.orders.select("provider_id")
    )
    return (
        staged_ids.distinct()
        .join(providers, "provider_id", "left_anti")
        .withColumn("dw_load_timestamp", F.lit(run_time))
    )


def find_new_rows(staged: DataFrame, fact: DataFrame, entity: Entity) -> DataFrame:
    """Return staged rows whose id is not in the fact table for any date, including duplicates."""
    return KeySet(to_fact_schema(staged, entity), entity.fact.key).absent_from(fact)


def deduplicate_keep_first(df: DataFrame, entity: Entity) -> DataFrame:
    """Keep the earliest loaded row per id, breaking ties by value columns in ascending order."""
    first_row = min_row("dw_load_timestamp", *entity.value_columns)
    deduplicated = df.groupBy(entity.id_column).agg(first_row.alias("first"))
    return deduplicated.select(entity.id_column, "first.*").select(entity.fact.columns)


def find_conflicting_ids(
    incoming: DataFrame,
    previously_staged: DataFrame,
    existing: DataFrame,
    entity: Entity,
) -> DataFrame:
    """Return incoming ids that span multiple loads or are in ``previously_staged`` or ``existing``.

    ``load_timestamp`` is the id's earliest load time if that load has incoming rows and the id is
    not in ``existing``; otherwise it is null. Only ids and load times are shuffled, and only once.
    """
    key = entity.id_column
    loaded_at = F.col("load_timestamp")
    seen_ids = previously_staged.select(key, loaded_at.alias("older_at")).unionByName(
        existing.select(key, F.lit(True).alias("is_known")), allowMissingColumns=True
    )
    is_first_load = F.expr(
        "is_known IS NULL AND (first_older IS NULL OR first_arrived <= first_older)"
    )
    return (
        incoming.select(key, loaded_at.alias("arrived_at"))
        .unionByName(KeySet(incoming, [key]).screen(seen_ids), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
            F.min("older_at").alias("first_older"),
            F.max("is_known").alias("is_known"),
        )
        .filter("first_arrived IS NOT NULL")
        .filter("is_known OR first_older IS NOT NULL OR first_arrived < last_arrived")
        .select(
            key, F.when(is_first_load, F.col("first_arrived")).alias("load_timestamp")
        )
    )


def find_corrections(staged: DataFrame, stored: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version of each staged id, unless it is already the id's only fact row.

    Both inputs use the fact schema. ``stored`` holds the existing fact rows for the staged ids;
    their months are returned in ``stored_months``.
    """
    versions = (
        staged.withColumn("is_staged", F.lit(True))
        .unionByName(stored.withColumn("is_staged", F.lit(False)))
        .withColumn("age", -F.unix_micros("dw_load_timestamp"))
    )
    stored_month = F.when(~F.col("is_staged"), truncate_to_month(entity.date_column))
    # is_staged is the final tie-breaker, so a stored row takes precedence over an identical staged row.
    latest_row = min_row("age", "dw_load_timestamp", *entity.value_columns, "is_staged")
    return (
        versions.groupBy(entity.id_column)
        .agg(
            latest_row.alias("newest"),
            F.count(stored_month).alias("stored_rows"),
            F.collect_set(stored_month).alias("stored_months"),
        )
        .filter(F.col("newest.is_staged") | (F.col("stored_rows") > 1))
        .select(entity.id_column, "newest.*", "stored_months")
        .select(*entity.fact.columns, "stored_months")
    )


def find_mismatched_ids(
    expected: DataFrame, stored: DataFrame, entity: Entity
) -> DataFrame:
    """Return ids whose stored rows differ from the expected rows, with their ``stored_months``."""
    combined = expected.withColumn("is_stored", F.lit(False)).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )
    stored_month = F.when(F.col("stored") > 0, truncate_to_month(entity.date_column))
    return (
        combined.groupBy(entity.fact.columns)
        .agg(
            F.expr("count_if(is_stored) AS stored"),
            F.expr("count_if(NOT is_stored) AS wanted"),
        )
        .groupBy(entity.id_column)
        .agg(
            F.bool_or(F.col("stored") != F.col("wanted")).alias("differs"),
            F.sum("wanted").alias("wanted_rows"),
            F.collect_set(stored_month).alias("stored_months"),
        )
        .filter("differs")
    )


def get_archivable_ids(
    staged: DataFrame,
    fact: DataFrame,
    providers: DataFrame,
    entity: Entity,
    cutoff: datetime,
) -> DataFrame:
    """Return ids whose staged rows all predate ``cutoff``, are merged and have a known provider."""
    key = entity.id_column
    columns = [entity.id_column, *entity.value_columns]
    is_before_cutoff = F.col("load_timestamp") < cutoff
    known_providers = providers.select("provider_id", F.lit(True).alias("is_known"))
    flagged = staged.join(known_providers, "provider_id", "left").select(
        *columns, (is_before_cutoff & F.col("is_known").isNotNull()).alias("may_move")
    )
    stored = KeySet(staged.filter(is_before_cutoff), [key]).keep(fact.select(columns))
    return (
        flagged.unionByName(stored, allowMissingColumns=True)
        .groupBy(columns)
        .agg(
            F.expr("bool_and(may_move) AS may_move"),
            F.expr("any(may_move IS NULL) AS stored"),
        )
        .groupBy(key)
        .agg(F.bool_and(F.col("may_move") & F.col("stored")).alias("is_settled"))
        .filter("is_settled")
        .select(key)
    )


def find_duplicate_ids(fact: DataFrame, entity: Entity) -> DataFrame:
    """Return ids that have more than one row."""
    counts = fact.groupBy(entity.id_column).count()
    return counts.filter(F.col("count") > 1).select(entity.id_column)


def get_removed_rows(original: DataFrame, retained: DataFrame) -> DataFrame:
    """Return the multiset difference ``original - retained`` as distinct rows with a ``copies`` count."""
    positive_rows = original.select(*retained.columns, F.lit(1).alias("sign"))
    signed_rows = positive_rows.unionByName(retained.withColumn("sign", F.lit(-1)))
    net_counts = signed_rows.groupBy(retained.columns).agg(
        F.sum("sign").alias("copies")
    )
    return net_counts.filter(F.col("copies") > 0)
