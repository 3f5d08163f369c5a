"""Tests for merges, corrections, repairs and the full pipeline, including reruns and restarts."""

from functools import partial

import pytest

from lapsewise.plans.full_run import run_stages
from lapsewise.plans.ingest import ingest_files
from lapsewise.plans.install import import_rows
from lapsewise.plans.load import MergeResult, load_pending, load_star, merge_facts
from lapsewise.plans.maintenance import apply_corrections, compact, deduplicate_orders
from lapsewise.sources import tables
from lapsewise.sources.paths import StoragePath
from lapsewise.sources.tables import (
    FACT_ORDERS,
    FACT_PAYMENTS,
    ORDERS,
    PAYMENTS,
    STG_PAYMENTS,
)
from lapsewise.sources.warehouse import UnfinishedWriteError
from tests.building import (
    RUN_TIME,
    as_tuples,
    utc_timestamp,
    day,
    get_table_path,
    make_df,
    make_landing_file,
    to_decimal,
    order,
    make_payment,
    staging,
    star,
    stopped_before_writing,
    list_data_files,
)
from tests.comparing import assert_rows


def append_rows(warehouse, table, rows):
    warehouse.append(table, make_df(warehouse.spark, table, rows))


def list_month_partition_files(warehouse, table, month):
    return {
        file
        for file in list_data_files(warehouse, table)
        if f"={month}-01" in file.parent.name
    }


def test_load_inserts_only_new_ids_and_preserves_their_duplicates(spark, warehouse):
    existing_payment = make_payment("known", "A", "2025-01-01")
    import_rows(
        warehouse,
        dict(zip(tables.STAR_TABLES, star(spark, ["A", "Idle"], [existing_payment]))),
    )
    files_before = list_data_files(warehouse, FACT_PAYMENTS)
    new_payments = [make_payment("new", "B", "2025-01-02")] * 2 + [
        make_payment("Known", "A", "2025-02-01", None)
    ]
    orders = [
        order("O1", "B", "2025-01-01"),
        order("O2", "C", "2025-01-01", cycle=None),
    ]
    staged = staging(
        spark, [make_payment("known", "A", "2025-03-01", "99"), *new_payments], orders
    )

    assert load_star(warehouse, staged, RUN_TIME) == [
        MergeResult("dim_providers", inserted=2),
        MergeResult("fact_payments", inserted=3),
        MergeResult("fact_orders", inserted=1, refused=1),
    ]
    assert [
        result.inserted
        for result in load_star(warehouse, staged, utc_timestamp("2026-01-01"))
    ] == [0] * 3
    assert_rows(
        warehouse.read(FACT_PAYMENTS),
        as_tuples(FACT_PAYMENTS, [existing_payment, *new_payments]),
    )
    assert files_before < list_data_files(warehouse, FACT_PAYMENTS)
    assert_rows(
        warehouse.read(tables.DIM_PROVIDERS),
        [
            ("A", utc_timestamp("2025-01-01")),
            ("Idle", utc_timestamp("2025-01-01")),
            ("B", RUN_TIME),
            ("C", RUN_TIME),
        ],
    )
    rejected_df = warehouse.read(tables.REJECTED_ROWS).drop("staged_row")
    assert_rows(rejected_df, [("orders", "O2", ("subscription_cycle_months",))])


def test_merge_recovers_from_partial_commit(spark, warehouse, monkeypatch):
    rows = [
        make_payment("P", "A", "2025-01-01", "10"),
        make_payment("P", "A", "2025-02-01", "99"),
    ]
    staged_df = make_df(spark, STG_PAYMENTS, rows)
    original_rename = StoragePath.rename

    def fail_after_first_file(path, target):
        if list_data_files(warehouse, FACT_PAYMENTS):
            raise RuntimeError("stopped by the test")
        original_rename(path, target)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by"
    ):
        patch.setattr(StoragePath, "rename", fail_after_first_file)
        merge_facts(warehouse, PAYMENTS, staged_df)
    assert len(list_data_files(warehouse, FACT_PAYMENTS)) == 1
    with pytest.raises(UnfinishedWriteError):
        warehouse.read(FACT_PAYMENTS)
    merge_facts(warehouse, PAYMENTS, staged_df)
    assert_rows(warehouse.read(FACT_PAYMENTS), as_tuples(FACT_PAYMENTS, rows))


def test_first_wins_keeps_earliest_load_and_breaks_ties_by_lowest_values(
    spark, warehouse
):
    expected = make_payment("P", "B", "2025-01-01", "7")
    other_versions = [
        make_payment("P", "A", "2025-01-01", "1", loaded="2025-10-02"),
        make_payment("P", "B", "2025-01-01", None),
        make_payment("P", "B", "2025-01-01", "8"),
    ]
    staged_df = make_df(spark, STG_PAYMENTS, [*other_versions, expected, expected])
    assert merge_facts(warehouse, PAYMENTS, staged_df, first_wins=True).inserted == 1
    assert merge_facts(warehouse, PAYMENTS, staged_df, first_wins=True).inserted == 0
    assert_rows(warehouse.read(FACT_PAYMENTS), as_tuples(FACT_PAYMENTS, [expected]))


def test_corrections_upsert_payments_and_rewrite_only_affected_partitions(
    spark, warehouse
):
    unchanged = [
        make_payment("stands", "A", "2025-03-01"),
        *[make_payment("unstaged", "A", "2025-02-01")] * 2,
    ]
    append_rows(
        warehouse, FACT_PAYMENTS, [make_payment("moves", "A", "2025-01-01"), *unchanged]
    )
    march_files = list_month_partition_files(warehouse, FACT_PAYMENTS, "2025-03")
    changes = [
        make_payment("moves", "B", "2025-02-02", None, loaded="2025-10-02"),
        make_payment("new", "B", "2025-03-02"),
    ]
    outdated = make_payment("stands", "A", "2025-03-01", "1", loaded="2025-09-01")
    staged_df = make_df(spark, STG_PAYMENTS, [*changes, outdated])

    apply_corrections(warehouse, PAYMENTS, staged_df)
    assert_rows(
        warehouse.read(FACT_PAYMENTS), as_tuples(FACT_PAYMENTS, unchanged + changes)
    )
    files = list_data_files(warehouse, FACT_PAYMENTS)
    assert march_files and march_files < files
    apply_corrections(warehouse, PAYMENTS, staged_df)
    assert list_data_files(warehouse, FACT_PAYMENTS) == files


@pytest.mark.parametrize(
    "stop_at", [tables.REMOVED_ORDERS, FACT_ORDERS], ids=lambda t: t.name
)
def test_order_deduplication_is_lossless_and_idempotent_after_restart(
    warehouse, stop_at
):
    first_version = order("O1", "B", "2025-02-01")
    unique_order = order("O2", "A", "2025-03-01")
    later_version = order("O1", "A", "2025-01-01", loaded="2025-10-02")
    append_rows(
        warehouse,
        FACT_ORDERS,
        [later_version, first_version, first_version, first_version, unique_order],
    )
    march_files = list_month_partition_files(warehouse, FACT_ORDERS, "2025-03")
    with stopped_before_writing(stop_at):
        deduplicate_orders(warehouse)
    deduplicate_orders(warehouse)
    deduplicate_orders(warehouse)

    assert_rows(
        warehouse.read(FACT_ORDERS),
        as_tuples(FACT_ORDERS, [first_version, unique_order]),
    )
    removed = as_tuples(
        tables.REMOVED_ORDERS,
        [{**first_version, "copies": 2}, {**later_version, "copies": 1}],
    )
    assert_rows(warehouse.read(tables.REMOVED_ORDERS), removed)
    assert list_month_partition_files(warehouse, FACT_ORDERS, "2025-03") == march_files


def test_compaction_rewrites_only_partitions_over_file_limit(warehouse):
    rows = [order("O", "A", f"2025-0{month}-01") for month in (1, 1, 2)]
    for row in rows:
        append_rows(warehouse, FACT_ORDERS, [row])
    february_files = list_month_partition_files(warehouse, FACT_ORDERS, "2025-02")
    compact(warehouse, ORDERS, tolerated_files=1)
    assert len(list_month_partition_files(warehouse, FACT_ORDERS, "2025-01")) == 1
    assert (
        list_month_partition_files(warehouse, FACT_ORDERS, "2025-02") == february_files
    )
    assert_rows(warehouse.read(FACT_ORDERS), as_tuples(FACT_ORDERS, rows))


def test_pipeline_recovers_from_interruption_in_every_stage(spark, warehouse):
    files = [
        make_landing_file(
            1,
            "orders.csv",
            "header",
            "A,O1,2025-01-31,plan_3m",
            "B,O2,2025-01-31,plan_9m",
        ),
        make_landing_file(
            2, "payments.csv", "header", *["P1,A,2025-07-03,1,2,3.004,1,2"] * 2
        ),
    ]
    landing_files_df = make_df(spark, tables.LANDING_FILES, files)
    run = partial(run_stages, warehouse, landing_files_df, RUN_TIME, day("2025-09-30"))
    failure_points = (
        tables.FILE_AUDIT,
        FACT_ORDERS,
        tables.PROVIDER_SEGMENTATION,
        tables.TRAINING_DATA,
    )
    for table in failure_points:
        with stopped_before_writing(table):
            run()
    run()

    assert [df.count() for df in (*warehouse.staging(), *warehouse.star())] == [2] * 5
    segmentation_df = warehouse.read(tables.PROVIDER_SEGMENTATION)
    assert_rows(
        segmentation_df.select(
            "provider_id", "revenue_total", "payments_count", "orders_count"
        ),
        [("A", to_decimal("6"), 1, 1), ("B", None, None, 1)],
    )
    columns = ("provider_id", "churn_label", "num_payments_last_90d")
    assert_rows(warehouse.read(tables.TRAINING_DATA).select(*columns), [("A", 1, 2)])


def test_incremental_load_reads_only_batches_ingested_since_last_load(spark, warehouse):
    def ingest(file_number, *records):
        file = make_landing_file(
            file_number, f"orders {file_number}.csv", "header", *records
        )
        ingest_files(warehouse, make_df(spark, tables.LANDING_FILES, [file]))

    ingest(1, "A,O1,2025-01-01,")
    load_pending(warehouse, RUN_TIME)
    assert load_pending(warehouse, RUN_TIME) == []
    (merged_file,) = list_data_files(warehouse, ORDERS.staging)
    (get_table_path(warehouse, ORDERS.staging) / merged_file).write_text(
        "corrupted for the test"
    )
    ingest(2, "A,O1,2025-01-02,", "A,O2,2025-01-03,")
    load_pending(warehouse, RUN_TIME)

    orders_df = warehouse.read(FACT_ORDERS).select("order_id", "order_date")
    assert_rows(orders_df, [("O1", day("2025-01-01")), ("O2", day("2025-01-03"))])
    merge_log_df = (
        warehouse.read(tables.MERGE_LOG)
        .filter("inserted > 0")
        .select("load_id", "table_name")
    )
    assert_rows(
        merge_log_df, [(1, "dim_providers"), (1, "fact_orders"), (2, "fact_orders")]
    )


def test_unknown_stages_are_rejected(warehouse):
    with pytest.raises(ValueError, match="Unknown stages"):
        run_stages(warehouse, None, RUN_TIME, stages=["lode"])
