"""Tests that streaming output matches batch output regardless of batching, order or restarts."""

import os
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from lapsewise import Warehouse
from lapsewise.operators.uploads import summarize_notifications
from lapsewise.plans import journal
from lapsewise.plans.install import import_extracts, import_rows
from lapsewise.queries import reporting_sql, streams_sql
from lapsewise.queries.warehouse import get_inserted_rows
from lapsewise.session import create_small_dataframe
from lapsewise.sources import tables
from lapsewise.sources.extracts import read_extract, stream_extract
from lapsewise.sources.landing import LandingFolder
from lapsewise.sources.tables import (
    DIM_PROVIDERS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    ORDERS,
    Staging,
)
from lapsewise.streaming import churn, flow, loads, reports
from tests.building import (
    RUN_TIME,
    add_extract_file,
    as_tuples,
    utc_timestamp,
    day,
    get_table_path,
    make_df,
    make_landing_file,
    make_landing_event,
    order,
    make_payment,
    star,
    stopped_before_writing,
    list_data_files,
)
from tests.comparing import assert_matches_sql, assert_rows, collect_row_counts

CUTOFF_DATE = day("2025-09-30")


@pytest.fixture
def warehouse(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return Warehouse.scratch(session)


@pytest.fixture
def replay(warehouse, odd_dir, tmp_path):
    """Stream the edge-case extracts in two batches. The second fails once and is retried."""

    def run(
        start_query,
        source_tables,
        output_table,
        in_first_batch=lambda index, row: index % 3 > 0,
    ):
        def write_input_batch(is_first):
            for table in source_tables:
                rows = pq.read_table(Path(odd_dir, f"{table.name}.parquet")).to_pylist()
                batch_rows = (
                    row
                    for i, row in enumerate(rows)
                    if in_first_batch(i, row) == is_first
                )
                add_extract_file(tmp_path, table, batch_rows)

        def run_stream():
            streams = (
                stream_extract(warehouse.spark, tmp_path, table)
                for table in source_tables
            )
            start_query(warehouse, *streams).awaitTermination()

        write_input_batch(is_first=True)
        run_stream()
        write_input_batch(is_first=False)
        with stopped_before_writing(output_table):
            run_stream()
        run_stream()
        return warehouse.read(output_table)

    return run


def start_alerts(warehouse, orders):
    return churn.start_churn_alerts(warehouse, orders, CUTOFF_DATE)


JOBS = {
    tables.PROVIDER_PAYMENT_TOTALS: (
        reports.start_payment_totals,
        [FACT_PAYMENTS],
        streams_sql.PAYMENT_TOTALS,
    ),
    tables.PROVIDER_CURRENT_CYCLE: (
        reports.start_current_cycle,
        [FACT_ORDERS],
        streams_sql.CURRENT_CYCLES,
    ),
    tables.PROVIDER_CYCLE_ANALYSIS: (
        reports.start_cycle_analysis,
        [FACT_PAYMENTS, FACT_ORDERS],
        reporting_sql.CYCLE_ANALYSIS,
    ),
    tables.PAYMENT_FEATURES: (
        churn.start_payment_features,
        [FACT_PAYMENTS],
        streams_sql.MONTH_END_PAYMENT_FEATURES,
    ),
    tables.CHURN_ALERTS: (start_alerts, [FACT_ORDERS], streams_sql.LAPSE_ALERTS),
}


@pytest.mark.parametrize("table", JOBS, ids=lambda table: table.name)
def test_streaming_output_matches_batch_result(replay, odd_dir, table):
    start_query, source_tables, sql = JOBS[table]
    assert_matches_sql(replay(start_query, source_tables, table), sql, odd_dir)


def test_each_new_order_is_inserted_once(replay, warehouse, odd_dir):
    import_extracts(warehouse, odd_dir, FACT_ORDERS)
    replay(
        lambda warehouse, staging_stream: loads.start_fact_merge(
            warehouse, ORDERS, staging_stream
        ),
        [ORDERS.staging],
        FACT_ORDERS,
        in_first_batch=lambda _, row: row["load_timestamp"].date() <= CUTOFF_DATE,
    )
    inserted_df = get_inserted_rows(warehouse, odd_dir, ORDERS)
    assert_matches_sql(inserted_df, streams_sql.FIRST_NEW_ORDERS, odd_dir)


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_fact_merge_keeps_first_row_per_id_at_any_batch_size(
    warehouse, tmp_path, files_per_batch
):
    existing_order = order("known", "A", "2024-01-01")
    import_rows(
        warehouse,
        {FACT_ORDERS: make_df(warehouse.spark, FACT_ORDERS, [existing_order])},
    )
    expected_inserts = [
        order("split", "A", "2025-01-01"),
        order("late", "A", "2025-03-01", 6, "2025-09-01"),
    ]
    files = [
        [order("split", "B", "2025-01-01"), order("late", "A", "2025-02-01")],
        [expected_inserts[0], order("known", "B", "2025-01-01", loaded="2020-01-01")],
        [expected_inserts[1], order("split", "A", "2025-01-01", None, "2020-01-01")],
    ]
    for index, rows in enumerate(files):
        add_extract_file(tmp_path, ORDERS.staging, rows)
        os.utime(
            tmp_path / f"stg_orders.parquet/part-{index}.parquet", (0, 1e9 + index)
        )
    staging_stream = stream_extract(
        warehouse.spark, tmp_path, ORDERS.staging, files_per_batch
    )
    loads.start_fact_merge(warehouse, ORDERS, staging_stream).awaitTermination()
    assert_rows(
        warehouse.read(FACT_ORDERS),
        as_tuples(FACT_ORDERS, [existing_order, *expected_inserts]),
    )


def test_fact_merge_reads_only_affected_month_partitions(warehouse, tmp_path):
    existing_order = order("known", "A", "2024-01-01")
    import_rows(
        warehouse,
        {FACT_ORDERS: make_df(warehouse.spark, FACT_ORDERS, [existing_order])},
    )
    (old_file,) = list_data_files(warehouse, FACT_ORDERS)
    for order_ids in (["first"], ["first", "known", "second"]):
        add_extract_file(
            tmp_path,
            ORDERS.staging,
            [order(order_id, "A", "2025-01-01") for order_id in order_ids],
        )
        staging_stream = stream_extract(warehouse.spark, tmp_path, ORDERS.staging)
        loads.start_fact_merge(warehouse, ORDERS, staging_stream).awaitTermination()
        (get_table_path(warehouse, FACT_ORDERS) / old_file).write_text(
            "corrupted for the test"
        )
    inserted_df = warehouse.read(FACT_ORDERS, order_month=["2025-01-01"])
    assert_rows(inserted_df.select("order_id"), [("first",), ("second",)])


def test_fact_merge_buckets_id_state_and_updates_only_affected_buckets(
    warehouse, tmp_path
):
    existing_payments = [make_payment(f"K{n}", "A", "2024-01-01") for n in range(2000)]
    import_rows(
        warehouse,
        {FACT_PAYMENTS: make_df(warehouse.spark, FACT_PAYMENTS, existing_payments)},
    )
    state_update_counts = []
    for payment_ids in (["K1", "first"], ["K1999", "second"]):
        add_extract_file(
            tmp_path,
            tables.STG_PAYMENTS,
            [make_payment(payment_id, "B", "2025-01-01") for payment_id in payment_ids],
        )
        staging_stream = stream_extract(warehouse.spark, tmp_path, tables.STG_PAYMENTS)
        query = loads.start_fact_merge(warehouse, tables.PAYMENTS, staging_stream)
        query.awaitTermination()
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        state_update_counts.append(sum(op.numRowsUpdated for op in state_operators))
    assert 0 < state_update_counts[1] <= 4 < state_update_counts[0] <= 20
    new_payments = [
        make_payment(payment_id, "B", "2025-01-01")
        for payment_id in ("first", "second")
    ]
    assert_rows(
        warehouse.read(FACT_PAYMENTS),
        as_tuples(FACT_PAYMENTS, [*existing_payments, *new_payments]),
    )


def test_micro_batch_writes_only_affected_providers(warehouse, tmp_path):
    table = tables.PROVIDER_CURRENT_CYCLE
    previous_files = set()
    for date, provider_count in (("2025-01-01", 1000), ("2025-02-01", 100)):
        previous_files = list_data_files(warehouse, table)
        add_extract_file(
            tmp_path,
            FACT_ORDERS,
            [order(date, str(n), date) for n in range(provider_count)],
        )
        orders = stream_extract(warehouse.spark, tmp_path, FACT_ORDERS)
        reports.start_current_cycle(warehouse, orders).awaitTermination()
    assert previous_files and previous_files < list_data_files(warehouse, table)
    assert_rows(
        warehouse.scan(table).groupBy("batch_id").count(), [(0, 1000), (1, 100)]
    )
    last_order_counts_df = warehouse.read(table).groupBy("last_order_id").count()
    assert_rows(last_order_counts_df, [("2025-01-01", 900), ("2025-02-01", 100)])


def test_journal_keeps_latest_rows_after_compaction_and_replay(warehouse, monkeypatch):
    monkeypatch.setattr(journal, "SEGMENTS_PER_RING", 2)
    table = tables.ORDER_TERMS
    date = day("2025-01-01")
    batches = [["A", "B", "C"], ["B"], ["-C"], [], ["B"], ["D"], [], ["-D"], ["E"]]
    for batch_id, changes in enumerate(batches):
        rows = [
            (change[-1], date, batch_id, date, change[0] == "-") for change in changes
        ]
        batch_df = create_small_dataframe(
            warehouse.spark, rows, f"{table.ddl}, withdrawn boolean"
        )
        for _ in range(1 + (batch_id == 3)):
            journal.record(warehouse, table, batch_df, batch_id)
    current_df = warehouse.read(table).select("provider_id", "cycle_months")
    assert_rows(current_df, [("A", 0), ("B", 4), ("E", 8)])
    assert len(warehouse.partitions(table)) == 7


def test_notification_batch_replay_is_idempotent(warehouse, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/payments.csv").write_text("header\nP1,A,2025-03-01,1,2,3,1,2")

    def run_stream():
        notification_stream = stream_extract(
            warehouse.spark, tmp_path, tables.LANDING_EVENTS
        )
        landing = LandingFolder(warehouse.spark, tmp_path)
        loads.start_notice_handling(
            warehouse, notification_stream, landing
        ).awaitTermination()

    events = [
        make_landing_event(1, "payments.csv"),
        make_landing_event(2, "../uploads/payments.csv"),
    ]
    for _ in range(2):
        add_extract_file(tmp_path, tables.LANDING_EVENTS, events)
        run_stream()
    # Delete the last checkpoint commit to simulate a crash just after the batch was processed.
    commits_dir = Path(urlparse(warehouse.location("checkpoints/notices/commits")).path)
    for commit_file in commits_dir.glob("*1*"):
        commit_file.unlink()
    run_stream()
    summary_df = summarize_notifications(warehouse.finished(tables.NOTIFICATION_LOG))
    assert_rows(
        summary_df.select(
            "event_id", "deliveries", "outcome", "rows_appended", "revenue_appended"
        ),
        [(1, 2, "loaded", 2, 6), (2, 2, "missing", 0, None)],
    )
    assert warehouse.staging().payments.count() == 2


def test_flow_keeps_earliest_load_per_id_regardless_of_arrival_order(
    warehouse, tmp_path
):
    initial_tables = star(
        warehouse.spark, ["A"], [make_payment("known", "A", "2025-01-01", "1")]
    )
    import_rows(warehouse, dict(zip(tables.STAR_TABLES, initial_tables)))
    later_lines = ["header", "P,B,2025-02-01,,,900,,", "known,C,2025-01-01,,,900,,"]
    earlier_lines = ["header", "P,A,2025-01-05,,,20,,"]
    batches = [
        [
            make_landing_file(1, "payments 1", *later_lines, landed_at="2025-12-21"),
            make_landing_file(2, "orders", "?", "?"),
        ],
        [
            make_landing_file(3, "payments 3", *earlier_lines),
            make_landing_file(4, "orders 4", "header", "A,O,2025-01-31,6m"),
        ],
        [make_landing_file(5, "payments 5", *earlier_lines)],
    ]

    def run_stream():
        file_stream = stream_extract(warehouse.spark, tmp_path, tables.LANDING_FILES)
        flow.start_flow(warehouse, file_stream, RUN_TIME).awaitTermination()

    for index, batch in enumerate(batches):
        add_extract_file(tmp_path, tables.LANDING_FILES, batch)
        if index == 1:
            with stopped_before_writing(FACT_ORDERS):
                run_stream()
        run_stream()
    revenue_df = warehouse.read(tables.PROVIDER_SEGMENTATION).select(
        "provider_id", "revenue_total"
    )
    assert_rows(revenue_df, [("A", 41), ("B", None), ("C", None)])
    analysis_df = warehouse.read(tables.PROVIDER_CYCLE_ANALYSIS)
    assert_rows(analysis_df.select("cycle_months", "cycle_revenue_total"), [(6, 41)])


def test_flow_shuffles_new_rows_only_on_write(warehouse, tmp_path, monkeypatch, capsys):
    initial_tables = star(
        warehouse.spark, ["A"], [make_payment("known", "A", "2025-01-01", "1")]
    )
    import_rows(warehouse, dict(zip(tables.STAR_TABLES, initial_tables)))
    warehouse.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "400b")
    new_lines = [f"P{n},A,2025-01-05,,,2,," for n in range(300)]
    duplicate_lines = ["P0,A,2025-01-05,,,900,,", "known,A,2025-01-01,,,900,,"]
    batch = [
        make_landing_file(1, "payments 1", "header", *new_lines),
        make_landing_file(
            2, "payments 2", "header", *duplicate_lines, landed_at="2025-12-21"
        ),
    ]
    add_extract_file(tmp_path, tables.LANDING_FILES, batch)
    file_stream = stream_extract(warehouse.spark, tmp_path, tables.LANDING_FILES)
    get_writer = type(file_stream).write.fget

    def explain_and_get_writer(df):
        df.explain("formatted")
        return get_writer(df)

    monkeypatch.setattr(type(file_stream), "write", property(explain_and_get_writer))
    flow.start_flow(warehouse, file_stream, RUN_TIME).awaitTermination()
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    # Expect one shuffle for the staging write and one for the fact table write.
    assert sum("copay_amount#" in columns for columns in shuffle_inputs) == 2
    assert not any("job#" in columns for columns in shuffle_inputs)
    assert_rows(
        warehouse.read(tables.PROVIDER_SEGMENTATION).select("revenue_total"), [(601,)]
    )
    for table in (tables.STG_PAYMENTS, FACT_PAYMENTS):
        file = get_table_path(warehouse, table) / min(list_data_files(warehouse, table))
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_provider_registration_uses_earliest_timestamp_with_late_data(
    replay, warehouse, odd_dir
):
    import_extracts(warehouse, odd_dir, DIM_PROVIDERS)
    dimension_df = replay(
        lambda warehouse, *streams: loads.start_provider_registration(
            warehouse, Staging(*streams)
        ),
        tables.STAGING_TABLES,
        DIM_PROVIDERS,
        in_first_batch=lambda _, row: row["load_timestamp"].date() > CUTOFF_DATE,
    )
    registrations_df = warehouse.read(tables.PROVIDER_REGISTRATIONS)
    assert_matches_sql(registrations_df, streams_sql.NEW_PROVIDERS, odd_dir)
    initial_df = read_extract(warehouse.spark, odd_dir, DIM_PROVIDERS)
    assert collect_row_counts(dimension_df) == collect_row_counts(
        initial_df
    ) + collect_row_counts(registrations_df, *DIM_PROVIDERS.columns)


def test_first_source_prefers_payments_on_load_timestamp_tie(warehouse, tmp_path):
    batches = [
        ([], [order("O", "A", "2025-01-01")]),
        ([make_payment("P", "A", "2025-01-01")], []),
    ]
    for batch in batches:
        for table, rows in zip(tables.STAGING_TABLES, batch):
            add_extract_file(tmp_path, table, rows)
        streams = (
            stream_extract(warehouse.spark, tmp_path, t) for t in tables.STAGING_TABLES
        )
        loads.start_provider_registration(
            warehouse, Staging(*streams)
        ).awaitTermination()
    registrations_df = warehouse.read(tables.PROVIDER_REGISTRATIONS)
    assert_rows(
        registrations_df.select("provider_id", "first_source"), [("A", "payments")]
    )


def test_alerts_fire_on_churn_date_and_are_retracted_by_late_orders(
    warehouse, tmp_path
):
    def run_alerts(cutoff_date):
        orders = stream_extract(warehouse.spark, tmp_path, FACT_ORDERS)
        churn.start_churn_alerts(warehouse, orders, day(cutoff_date)).awaitTermination()
        return warehouse.read(tables.CHURN_ALERTS).select("provider_id", "churn_date")

    add_extract_file(tmp_path, FACT_ORDERS, [order("O1", "A", "2025-01-01")])
    assert_rows(run_alerts("2025-06-29"), [])
    assert_rows(run_alerts("2025-06-30"), [("A", day("2025-06-30"))])
    add_extract_file(tmp_path, FACT_ORDERS, [order("O2", "A", "2025-06-30")])
    assert_rows(run_alerts("2025-06-30"), [])


def test_alerts_fire_at_midnight_without_new_input(warehouse, tmp_path, monkeypatch):
    clock_dates = iter(["2025-06-29", "2025-06-29", "2025-06-30"])
    monkeypatch.setattr(
        churn,
        "datetime",
        SimpleNamespace(now=lambda _: utc_timestamp(next(clock_dates))),
    )
    add_extract_file(tmp_path, FACT_ORDERS, [order("O1", "A", "2025-01-01")])
    orders = stream_extract(warehouse.spark, tmp_path, FACT_ORDERS)
    with pytest.raises(Exception, match="StopIteration"):
        churn.start_churn_alerts(warehouse, orders, None, "1 second").awaitTermination(
            300
        )
    assert_rows(
        warehouse.scan(tables.CHURN_ALERTS).select("provider_id", "batch_id"),
        [("A", 2)],
    )


def test_folder_watcher_stages_each_file_once(warehouse, tmp_path):
    landing = LandingFolder(warehouse.spark, tmp_path)

    def run_stream():
        loads.start_watch(warehouse, landing).awaitTermination()

    # The files are synthetic; the second is deliberately truncated.
    (tmp_path / "orders 1.csv").write_text("header\nA,O1,2025-01-01,plan_3m\n")
    (tmp_path / "orders 2.csv").write_text("header\nA,O2,2025-01-01,plan_3m\nA,O3,20")
    run_stream()
    (tmp_path / "orders 3.csv").write_text("header\nA,O1,2025-01-01,plan_3m\n")
    os.utime(tmp_path / "orders 3.csv", (0, 1e9))
    with stopped_before_writing(tables.FILE_AUDIT):
        run_stream()
    run_stream()
    assert_rows(
        warehouse.read(tables.STG_ORDERS).select("order_id"), [("O1",), ("O1",)]
    )
    assert_rows(
        warehouse.read(tables.FILE_AUDIT).select("object_name", "status"),
        [
            ("orders 1.csv", "loaded"),
            ("orders 2.csv", "rejected"),
            ("orders 3.csv", "loaded"),
        ],
    )


def test_stream_extract_raises_on_missing_source_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_orders.parquet"):
        stream_extract(spark, tmp_path, FACT_ORDERS)
