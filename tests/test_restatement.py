"""Tests for restatement jobs, with hand-computed results and failures injected at table writes."""

from functools import partial

import pytest

from lapsewise.functions.cycles import stated_cycle
from lapsewise.plans.install import import_rows
from lapsewise.plans.maintenance import (
    apply_corrections,
    archive_staging,
    compact,
    get_monthly_file_stats,
)
from lapsewise.plans.restatement import merge_aliases, remap_cycles, roll_back
from lapsewise.plans.training import write_snapshot
from lapsewise.sources import tables
from lapsewise.sources.tables import (
    DIM_PROVIDERS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    ORDERS,
    PAYMENTS,
    STG_PAYMENTS,
)
from tests.building import (
    RUN_TIME,
    as_tuples,
    utc_timestamp,
    day,
    make_df,
    order,
    make_payment,
    provider,
    staging,
    star,
    stopped_before_writing,
    list_data_files,
)
from tests.comparing import assert_rows


def populate_warehouse(warehouse, facts, staged=()):
    table_data = [*zip(tables.STAR_TABLES, facts), *zip(tables.STAGING_TABLES, staged)]
    import_rows(warehouse, dict(table_data))


def run_with_interruptions(job, *failure_points):
    for table in failure_points:
        with stopped_before_writing(table):
            job()
    job()


def test_rollback_merges_resent_rows_and_preserves_adjacent_loads(spark, warehouse):
    bad_rows = [
        make_payment("resent", "A", "2025-01-10", "999", loaded="2025-11-09"),
        make_payment(
            "partly", "A", "2025-02-10", "999", loaded="2025-11-15 23:59:59.999999"
        ),
    ]
    valid_rows = [
        make_payment(
            "partly", "A", "2025-02-10", "1", loaded="2025-11-08 23:59:59.999999"
        )
    ]
    resent = make_payment("resent", "A", "2025-03-10", "20", loaded="2025-11-16")
    ignored = make_payment("partly", "A", "2025-02-10", "300", loaded="2025-11-16")
    populate_warehouse(
        warehouse,
        star(spark, ["A"], bad_rows + valid_rows),
        staging(spark, [*bad_rows, resent, ignored]),
    )
    job = partial(
        roll_back,
        warehouse,
        utc_timestamp("2025-11-09"),
        utc_timestamp("2025-11-16"),
        RUN_TIME,
    )
    run_with_interruptions(
        job, STG_PAYMENTS, FACT_PAYMENTS, tables.PROVIDER_SEGMENTATION
    )

    assert_rows(
        warehouse.read(FACT_PAYMENTS), as_tuples(FACT_PAYMENTS, [*valid_rows, resent])
    )
    assert_rows(
        warehouse.read(STG_PAYMENTS), as_tuples(STG_PAYMENTS, [resent, ignored])
    )
    assert_rows(
        warehouse.read(tables.PROVIDER_SEGMENTATION).select("revenue_total"), [(21,)]
    )


def test_cycle_remapping_updates_orders_reports_and_training_snapshot(spark, warehouse):
    orders = [order("O1", "yearly", "2025-01-15", 0, order_type="plan_12m")] * 2
    orders += [order("O2", "vial", "2025-06-15", 3, order_type="vial_3ml")]
    orders += [order("O3", "same", "2025-09-01", 6, order_type="plan_6m")]
    payments = [make_payment("P", "yearly", "2025-01-20")]
    populate_warehouse(
        warehouse, star(spark, ["yearly", "vial", "same"], payments, orders)
    )
    write_snapshot(warehouse, warehouse.star(), day("2025-09-30"), RUN_TIME)
    assert_rows(
        warehouse.read(tables.TRAINING_DATA).select("provider_id"), [("yearly",)]
    )
    september_file = max(list_data_files(warehouse, FACT_ORDERS))
    job = partial(remap_cycles, warehouse, stated_cycle, RUN_TIME, [day("2025-09-30")])
    run_with_interruptions(job, FACT_ORDERS, tables.TRAINING_DATA)

    cycles_df = warehouse.read(FACT_ORDERS).select(
        "order_id", "subscription_cycle_months"
    )
    assert_rows(cycles_df, [("O1", 12), ("O1", 12), ("O2", 0), ("O3", 6)])
    assert september_file in list_data_files(warehouse, FACT_ORDERS)
    assert_rows(
        warehouse.read(tables.PROVIDER_CYCLE_ANALYSIS).select("cycle_months"), [(12,)]
    )
    assert_rows(warehouse.read(tables.TRAINING_DATA).select("provider_id"), [("vial",)])


def test_merging_aliases_preserves_rows_and_removes_false_churn(spark, warehouse):
    payments = [make_payment("P1", "A", "2025-01-20")] * 2 + [
        make_payment("P2", "a ", "2025-02-20")
    ] * 2
    orders = [order("O1", "a", "2025-01-15"), order("O2", "A", "2025-09-01")]
    orders += [order("O3", "gone", "2025-01-15")]
    existing_providers = [provider("a", "2024-01-01"), provider("a "), provider("gone")]
    populate_warehouse(
        warehouse,
        (
            make_df(spark, DIM_PROVIDERS, existing_providers),
            *star(spark, (), payments, orders)[1:],
        ),
    )
    january_file = min(list_data_files(warehouse, FACT_PAYMENTS))
    run_with_interruptions(
        partial(merge_aliases, warehouse, RUN_TIME, [day("2025-09-30")]), FACT_ORDERS
    )

    merged_providers = [provider("A", "2024-01-01"), provider("gone")]
    assert_rows(
        warehouse.read(DIM_PROVIDERS), as_tuples(DIM_PROVIDERS, merged_providers)
    )
    assert january_file in list_data_files(warehouse, FACT_PAYMENTS)
    report_df = warehouse.read(tables.PROVIDER_SEGMENTATION)
    totals_df = report_df.select("provider_id", "revenue_total", "orders_count")
    assert_rows(totals_df, [("A", 40, 2), ("gone", None, 1)])
    assert_rows(warehouse.read(tables.TRAINING_DATA).select("provider_id"), [("gone",)])


def test_id_is_archived_only_when_all_its_rows_are_eligible(spark, warehouse):
    archived_rows = [make_payment("settled", "A", "2025-01-01", None)] * 2
    merged_rows = [
        make_payment(name, "A", "2025-01-01") for name in ("recent", "corrected")
    ]
    merged_rows += [make_payment("orphan", "B", "2025-02-01")]
    retained_rows = [
        *merged_rows,
        make_payment("recent", "A", "2025-01-01", loaded="2025-11-01"),
        make_payment("corrected", "A", "2025-01-01", "11"),
        make_payment("pending", "A", "2025-01-01"),
    ]
    facts = star(
        spark,
        ["A"],
        [archived_rows[0], make_payment("settled", "A", "2025-03-01"), *merged_rows],
    )
    populate_warehouse(warehouse, (), staging(spark, archived_rows + retained_rows))
    job = partial(
        archive_staging, warehouse, facts, PAYMENTS, utc_timestamp("2025-11-01")
    )
    run_with_interruptions(job, PAYMENTS.archive, STG_PAYMENTS)

    assert_rows(
        warehouse.read(PAYMENTS.archive), as_tuples(STG_PAYMENTS, archived_rows)
    )
    assert_rows(warehouse.read(STG_PAYMENTS), as_tuples(STG_PAYMENTS, retained_rows))


def test_retry_after_failure_does_not_duplicate_archived_rows(
    spark, warehouse, monkeypatch
):
    rows = [make_payment("P", "A", "2025-01-01")] * 2
    populate_warehouse(warehouse, (), staging(spark, rows))
    job = partial(
        archive_staging,
        warehouse,
        star(spark, ["A"], rows),
        PAYMENTS,
        utc_timestamp("2025-11-01"),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse, "replace", None)
        job()
    job()
    assert [
        warehouse.read(table).count() for table in (STG_PAYMENTS, PAYMENTS.archive)
    ] == [0, 2]


def test_order_version_with_null_cycle_is_rejected_without_blocking_corrections(
    spark, warehouse
):
    unchanged = [order("refused", "A", "2025-01-05")] * 2
    populate_warehouse(
        warehouse, star(spark, orders=[order("O", "A", "2025-01-01"), *unchanged])
    )
    valid_version = order(
        "O", "B", "2025-02-01", 0, loaded="2025-10-02", order_type=None
    )
    invalid_versions = [
        order(name, "A", "2025-03-01", None, "2025-10-03") for name in ("O", "refused")
    ]
    for _ in range(2):
        apply_corrections(
            warehouse,
            ORDERS,
            make_df(spark, ORDERS.staging, [valid_version, *invalid_versions]),
        )
    assert_rows(
        warehouse.read(FACT_ORDERS), as_tuples(FACT_ORDERS, [valid_version, *unchanged])
    )
    assert_rows(
        warehouse.read(tables.REJECTED_ROWS).select("key_value"), [("O",), ("refused",)]
    )


def test_large_partition_is_compacted_into_multiple_files_above_size_threshold(
    spark, warehouse
):
    orders_df = spark.range(40_000, numPartitions=40).selectExpr(
        "md5(string(id)) AS order_id",
        "string(id % 100) AS provider_id",
        "DATE '2025-01-01' AS order_date",
        "'plan' AS order_type",
        "3 AS subscription_cycle_months",
        "TIMESTAMP '2025-01-01' AS dw_load_timestamp",
    )
    warehouse.prepare(FACT_ORDERS)
    FACT_ORDERS.conform(orders_df).write.insertInto(warehouse.name(FACT_ORDERS))
    job = partial(compact, warehouse, ORDERS, small_file_bytes=100_000)
    run_with_interruptions(job, FACT_ORDERS)

    (partition_stats,) = get_monthly_file_stats(warehouse, ORDERS).collect()
    assert 1 < partition_stats.files <= partition_stats.bytes / 100_000
    files = list_data_files(warehouse, FACT_ORDERS)
    job()
    assert list_data_files(warehouse, FACT_ORDERS) == files
    counts_df = warehouse.read(FACT_ORDERS).selectExpr(
        "count(*)", "count(DISTINCT order_id)"
    )
    assert_rows(counts_df, [(40_000, 40_000)])
