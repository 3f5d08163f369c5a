"""Tests that each predefined query expressible in SQL exactly matches its reference SQL result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewise.queries import (
    churn,
    churn_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    models,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    retention,
    retention_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparing import assert_matches_sql
from tests.odd_extracts import write_empty_extracts

SQL_BY_QUERY = {
    warehouse.create_warehouse_tables: warehouse_sql.MONTHLY_ROW_COUNTS,
    ingestion.ingest_payment_files: ingestion_sql.STAGED_PAYMENTS,
    ingestion.ingest_order_files: ingestion_sql.STAGED_ORDERS,
    ingestion.handle_landing_events: ingestion_sql.NOTIFICATION_OUTCOMES,
    ingestion.quarantine_bad_records: ingestion_sql.BAD_RECORDS,
    ingestion.check_file_headers: ingestion_sql.HEADER_VALIDATION,
    ingestion.find_repeated_uploads: ingestion_sql.DUPLICATE_UPLOADS,
    ingestion.find_unannounced_files: ingestion_sql.UNNOTIFIED_FILES,
    ingestion.landing_to_segmentation: ingestion_sql.SEGMENTATION_OF_LANDED_FILES,
    ingestion.landing_to_training_table: ingestion_sql.TRAINING_AFTER_FULL_RUN,
    warehouse.merge_dim_providers: warehouse_sql.MERGED_PROVIDERS,
    warehouse.merge_fact_payments: warehouse_sql.MERGED_PAYMENTS,
    warehouse.merge_fact_orders: warehouse_sql.MERGED_ORDERS,
    warehouse.load_warehouse: warehouse_sql.LOAD_REPORT,
    warehouse.merge_payments_first_wins: warehouse_sql.FIRST_NEW_PAYMENTS,
    warehouse.upsert_payment_corrections: warehouse_sql.CORRECTED_PAYMENTS,
    warehouse.upsert_order_corrections: warehouse_sql.CORRECTED_ORDERS,
    maintenance.archive_merged_staging: maintenance_sql.ROW_LOCATIONS_AFTER_ARCHIVING,
    maintenance.rollback_bad_loads: maintenance_sql.ROLLBACK_REPORT,
    maintenance.remap_order_cycles: maintenance_sql.REMAPPED_PROVIDERS,
    maintenance.merge_provider_aliases: maintenance_sql.CANONICAL_PROVIDER_TOTALS,
    warehouse.repair_repeated_orders: warehouse_sql.DEDUPLICATED_ORDERS,
    warehouse.provider_cycle_history: warehouse_sql.CYCLE_HISTORY,
    reporting.refresh_segmentation_after_load: reporting_sql.SEGMENTATION_AFTER_LOAD,
    reporting.refresh_cycle_analysis_after_load: reporting_sql.CYCLE_ANALYSIS_AFTER_LOAD,
    reporting.provider_segmentation: reporting_sql.PROVIDER_SEGMENTATION,
    reporting.provider_cycle_analysis: reporting_sql.CYCLE_ANALYSIS,
    reporting.segmentation_kpi_tiles: reporting_sql.KPI_TILES,
    reporting.segmentation_kpis_by_cycle: reporting_sql.KPIS_BY_CYCLE,
    reporting.segmentation_kpis_by_recency: reporting_sql.KPIS_BY_RECENCY,
    reporting.segmentation_drill: reporting_sql.QUARTERLY_PLAN_PROVIDERS,
    reporting.cycle_kpis_by_month: reporting_sql.CYCLE_KPIS_BY_MONTH,
    reporting.cycle_kpis_by_year: reporting_sql.CYCLE_KPIS_BY_YEAR,
    reporting.provider_value_segments: reporting_sql.VALUE_SEGMENTS,
    reporting.provider_monthly_activity: reporting_sql.MONTHLY_ACTIVITY,
    churn.churn_training_slice: churn_sql.TRAINING_SLICE,
    churn.churn_training_slice_observed: churn_sql.OBSERVED_SLICE,
    churn.churn_training_history: churn_sql.TRAINING_HISTORY,
    churn.churn_snapshot_rerun: churn_sql.TRAINING_AFTER_RERUN,
    churn.churn_scoring_features: churn_sql.SCORING_FEATURES,
    churn.churn_window_features: churn_sql.WINDOW_FEATURES,
    churn.churn_window_history: churn_sql.WINDOW_HISTORY,
    churn.provider_id_aliases: churn_sql.PROVIDER_ALIASES,
    models.churn_feature_drift: churn_sql.FEATURE_DRIFT,
    churn.churn_label_status: churn_sql.LABEL_STATUS,
    churn.churn_label_orders_and_payments: churn_sql.LABELS_BY_DEFINITION,
    churn.churn_window_sweep: churn_sql.WINDOW_SWEEP,
    churn.churn_feature_restatement: churn_sql.RESTATED_FEATURES,
    churn.overdue_revenue_at_risk: churn_sql.OVERDUE_CALL_LIST,
    quality.primary_key_violations: quality_sql.KEY_VIOLATIONS,
    quality.foreign_key_orphans: quality_sql.ORPHAN_PROVIDERS,
    quality.amount_identity_violations: quality_sql.UNBALANCED_PAYMENTS,
    quality.cycle_mapping_audit: quality_sql.CYCLE_MAPPINGS,
    quality.reconcile_staging_with_facts: quality_sql.RECONCILIATION,
    quality.load_audit: quality_sql.LOADS,
    quality.fact_completeness_by_lag: quality_sql.COMPLETENESS_BY_LAG,
    quality.duplicate_revenue_inflation: quality_sql.REVENUE_INFLATION,
    quality.cycle_mart_coverage: quality_sql.CYCLE_COVERAGE,
    retention.payments_by_order_in_force: retention_sql.PAYMENTS_BY_ORDER,
    retention.renewal_outcomes_by_month: retention_sql.RENEWAL_OUTCOMES,
    retention.monthly_provider_movement: retention_sql.PROVIDER_MOVEMENT,
    retention.cohort_revenue_retention: retention_sql.COHORT_RETENTION,
    retention.monthly_revenue_bridge: retention_sql.REVENUE_BRIDGE,
    retention.renewal_outlook: retention_sql.RENEWAL_OUTLOOK,
    retention.cycle_switch_matrix: retention_sql.TRANSITION_MATRIX,
    retention.cycle_mix_projection: retention_sql.CYCLE_MIX_PROJECTION,
    retention.subscription_spells: retention_sql.SUBSCRIPTION_PERIODS,
    retention.provider_survival_curve: retention_sql.SURVIVAL_CURVE,
    retention.renewal_chains: retention_sql.RENEWAL_CHAINS,
    streams.stream_merge_payments: warehouse_sql.FIRST_NEW_PAYMENTS,
    streams.stream_merge_orders: streams_sql.FIRST_NEW_ORDERS,
    streams.stream_new_providers: streams_sql.NEW_PROVIDERS,
    streams.stream_provider_payment_totals: streams_sql.PAYMENT_TOTALS,
    streams.stream_current_cycle: streams_sql.CURRENT_CYCLES,
    streams.stream_cycle_analysis: reporting_sql.CYCLE_ANALYSIS,
    streams.stream_payment_features: streams_sql.MONTH_END_PAYMENT_FEATURES,
    streams.stream_churn_alerts: streams_sql.LAPSE_ALERTS,
}


@pytest.fixture(scope="module")
def inputs(spark, shuffling_spark, sample_dir, odd_dir, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_extracts(empty_dir)
    return {
        "sample": (spark, sample_dir),
        "odd": (shuffling_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def comparisons(request, inputs):
    """Run all selected cases concurrently, since a single case leaves most cores idle."""

    def compare(query, extracts):
        session, data_dir = inputs[extracts]
        assert_matches_sql(query(session, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["extracts"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extracts", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, extracts):
    comparisons[query, extracts].result()
