"""Data quality reports for the staging and fact tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import quality
from lapsewise.sources.extracts import read_extract, read_facts
from lapsewise.sources.tables import DIM_PROVIDERS, ENTITIES, FACT_ORDERS, FACT_PAYMENTS

_union_all = partial(reduce, DataFrame.union)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate fact table keys, covering both exact duplicates and conflicting versions."""
    read_table = partial(read_extract, spark, data_dir)
    return _union_all(
        quality.find_key_violations(read_table(e.fact), e) for e in ENTITIES
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers referenced by a fact table but missing from the provider dimension."""
    read_table = partial(read_extract, spark, data_dir)
    return _union_all(
        quality.find_orphan_providers(read_table(e.fact), read_table(DIM_PROVIDERS), e)
        for e in ENTITIES
    )


def amount_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose amounts do not balance, with the size of each discrepancy."""
    return quality.find_unbalanced_payments(
        read_extract(spark, data_dir, FACT_PAYMENTS)
    )


def cycle_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order types whose cycle is unmapped or differs from the one parsed from their text."""
    return quality.check_cycle_mappings(read_extract(spark, data_dir, FACT_ORDERS))


def reconcile_staging_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows that are merged, pending, or corrections ignored by the merge."""
    read_table = partial(read_extract, spark, data_dir)
    return _union_all(
        quality.reconcile_staging(read_table(e.staging), read_table(e.fact), e)
        for e in ENTITIES
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, coverage and arrival lag for each staging and fact table load."""
    read_table = partial(read_extract, spark, data_dir)
    arrival_dfs = (
        quality.normalize_arrivals(read_table(t), t, e)
        for e in ENTITIES
        for t in (e.staging, e.fact)
    )
    return quality.summarize_loads(_union_all(arrival_dfs))


def fact_completeness_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of fact rows loaded, by days since their business date."""
    read_table = partial(read_extract, spark, data_dir)
    arrival_dfs = (
        quality.normalize_arrivals(read_table(e.fact), e.fact, e) for e in ENTITIES
    )
    return quality.compute_completeness_by_lag(_union_all(arrival_dfs))


def duplicate_revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate payment IDs inflate each month's reported revenue."""
    return quality.compute_revenue_inflation(
        read_extract(spark, data_dir, FACT_PAYMENTS)
    )


def cycle_mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue covered by the cycle analysis, and excluded revenue by reason."""
    return quality.compute_cycle_coverage(*read_facts(spark, data_dir))
