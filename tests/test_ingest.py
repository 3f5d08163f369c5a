"""Tests for ingesting landing files into staging. All data, valid or malformed, is synthetic."""

import gzip
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from lapsewise import Warehouse
from lapsewise.plans.ingest import handle_notifications, ingest_files
from lapsewise.session import get_shared_dir
from lapsewise.sources.extracts import read_extract
from lapsewise.sources.landing import LandingFolder
from lapsewise.sources.tables import (
    FILE_AUDIT,
    LANDING_EVENTS,
    LANDING_FILES,
    NOTIFICATION_LOG,
    QUARANTINE,
    STG_ORDERS,
    STG_PAYMENTS,
)
from tests.building import (
    utc_timestamp,
    day,
    make_df,
    make_landing_file,
    make_landing_event,
    stopped_before_writing,
)
from tests.comparing import assert_rows, collect_row_counts

VALID_ORDERS_FILE = make_landing_file(
    1, "orders.csv", "header", "A,O1,2025-01-31,plan_6m", "A,O2,2025-02-01,"
)
INVALID_ORDERS_FILE = make_landing_file(
    2, "orders 2.csv", "header", "B,O3,2025-01-01,plan_3m", "B,O4,2025-02-30,plan_3m"
)
UNRECOGNIZED_FILE = make_landing_file(
    3, "notes.csv", "header", "C,O5,2025-01-01,plan_3m"
)
PAYMENTS_FILE = make_landing_file(
    4, "payments.csv", "header", "P1,A,2025-03-01,1,2,3,1,2"
)


def test_file_ingestion_is_atomic_and_idempotent(spark, warehouse):
    assert (
        ingest_files(
            warehouse,
            make_df(
                spark,
                LANDING_FILES,
                [VALID_ORDERS_FILE, INVALID_ORDERS_FILE, UNRECOGNIZED_FILE],
            ),
        )
        == 1
    )
    assert (
        ingest_files(
            warehouse,
            make_df(
                spark,
                LANDING_FILES,
                [VALID_ORDERS_FILE, INVALID_ORDERS_FILE, PAYMENTS_FILE],
            ),
        )
        == 2
    )
    assert_rows(
        warehouse.read(STG_ORDERS),
        [
            ("A", "O1", day("2025-01-31"), "plan_6m", 6, utc_timestamp("2025-12-20")),
            ("A", "O2", day("2025-02-01"), None, 0, utc_timestamp("2025-12-20")),
        ],
    )
    assert_rows(warehouse.read(STG_PAYMENTS).select("payment_id"), [("P1",)])
    assert_rows(
        warehouse.scan(FILE_AUDIT).select(
            "load_id", "file_id", "status", "staged_rows"
        ),
        [
            (1, 1, "loaded", 2),
            (1, 2, "rejected", 0),
            (1, 3, "skipped", 0),
            (2, 4, "loaded", 1),
        ],
    )
    assert_rows(warehouse.read(QUARANTINE).drop("line"), [(2, 3, "orders", "bad_date")])


def test_interrupted_load_is_not_merged_and_is_overwritten_by_next_load(
    spark, warehouse
):
    with stopped_before_writing(FILE_AUDIT):
        ingest_files(
            warehouse, make_df(spark, LANDING_FILES, [VALID_ORDERS_FILE, PAYMENTS_FILE])
        )
    assert warehouse.staging().orders.isEmpty()
    assert not list(Path(get_shared_dir(spark)).glob("temporary*"))

    ingest_files(warehouse, make_df(spark, LANDING_FILES, [VALID_ORDERS_FILE]))
    assert_rows(warehouse.staging().orders.select("order_id"), [("O1",), ("O2",)])
    assert warehouse.read(STG_PAYMENTS).isEmpty()


def test_loads_file_once_per_notification_delivery(spark, warehouse):
    events = [make_landing_event(1, "orders.csv")] * 130 + [
        make_landing_event(2, "orders.csv"),
        make_landing_event(3, "orders 2.csv"),
    ]
    events += [
        make_landing_event(4, "notes.csv"),
        make_landing_event(5, "orders 3.csv"),
        make_landing_event(6, "payments.csv", ""),
    ]
    outcomes_df = handle_notifications(
        warehouse,
        make_df(spark, LANDING_EVENTS, events),
        make_df(
            spark,
            LANDING_FILES,
            [VALID_ORDERS_FILE, INVALID_ORDERS_FILE, UNRECOGNIZED_FILE, PAYMENTS_FILE],
        ),
    )
    assert_rows(
        outcomes_df,
        [
            (1, 130, "orders", "loaded", 260),
            (2, 1, "orders", "loaded", 2),
            (3, 1, "orders", "rejected", 0),
            (4, 1, None, "unrouted", 0),
            (5, 1, "orders", "missing", 0),
            (6, 1, None, "incomplete", 0),
        ],
    )
    assert collect_row_counts(warehouse.read(STG_ORDERS), "order_id") == Counter(
        {("O1",): 131, ("O2",): 131}
    )
    assert warehouse.read(STG_PAYMENTS).isEmpty()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = (
        [" "] * 80 + ["header"] + [f"line {n}" if n % 7 else "" for n in range(82, 200)]
    )
    (tmp_path / "a.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    (tmp_path / "b.csv").write_text("header\nonly\n")
    (tmp_path / "unwanted.csv").write_text("header\nunwanted\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    landing = LandingFolder(session, tmp_path)
    selected_files_df = landing.files().filter("object_name != 'unwanted.csv'")
    assert_rows(
        landing.record_lines(selected_files_df).select(
            "object_name", "line_number", "line"
        ),
        [("a.csv", n, f"line {n}") for n in range(82, 200) if n % 7]
        + [("b.csv", 2, "only")],
    )


def test_file_modified_after_listing_is_rejected_then_reingested(
    spark, warehouse, tmp_path
):
    (tmp_path / "orders.csv").write_text(VALID_ORDERS_FILE["content"])
    landing = LandingFolder(spark, tmp_path)
    stale_listing_df = landing.files()
    (tmp_path / "orders.csv").write_text("header\nA,O7,2025-01-31,")
    ingest_files(warehouse, stale_listing_df, landing.record_lines)
    ingest_files(warehouse, landing.files(), landing.record_lines)
    assert_rows(warehouse.read(STG_ORDERS).select("order_id"), [("O7",)])
    assert_rows(
        warehouse.read(QUARANTINE).select("reason", "line"),
        [("unreadable", "The file changed after it was listed.")],
    )


def test_opens_only_selected_files_regardless_of_file_count(spark, tmp_path):
    for i in range(10_001):
        (tmp_path / f"{i}.csv").write_text("header\nrecord")
    (tmp_path / "old.csv.gz").write_text(
        "opening this would fail, as it is not compressed"
    )
    landing = LandingFolder(spark, tmp_path)
    lines_df = landing.record_lines(landing.files().filter("object_name LIKE '%.csv'"))
    assert_rows(lines_df.groupBy("line").count(), [("record", 10_001)])


def test_listing_skips_recently_modified_files(spark, tmp_path):
    (tmp_path / "fresh.csv").touch()
    (tmp_path / "settled.csv").touch()
    os.utime(tmp_path / "settled.csv", (0, 1e9))
    files_df = LandingFolder(spark, tmp_path, settle_seconds=3600).files()
    assert_rows(files_df.select("object_name"), [("settled.csv",)])


def test_notification_log_is_committed_atomically_with_load(spark, warehouse):
    files_df = make_df(spark, LANDING_FILES, [VALID_ORDERS_FILE, PAYMENTS_FILE])

    def handle_events(*events):
        handle_notifications(
            warehouse, make_df(spark, LANDING_EVENTS, events), files_df
        )

    handle_events(make_landing_event(1, "notes.csv"))
    for table in (NOTIFICATION_LOG, FILE_AUDIT):
        with stopped_before_writing(table):
            handle_events(make_landing_event(2, "orders.csv"))
    ingest_files(warehouse, make_df(spark, LANDING_FILES, [PAYMENTS_FILE]))
    handle_events(make_landing_event(2, "orders.csv"))
    log_df = warehouse.finished(NOTIFICATION_LOG).select(
        "load_id", "event_id", "rows_appended"
    )
    assert_rows(log_df, [(1, 1, 0), (3, 2, 2)])
    assert warehouse.staging().orders.count() == 2


def test_folder_and_table_sources_produce_same_rows_and_statuses(
    spark, sample_dir, tmp_path
):
    files_df = read_extract(spark, sample_dir, LANDING_FILES)
    for file in files_df.withColumn("micros", F.unix_micros("landed_at")).collect():
        path = tmp_path / file.bucket / file.object_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content.encode())
        os.utime(path, ns=(0, file.micros * 1000))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    landing = LandingFolder(session, tmp_path, holds_buckets=True)
    table_warehouse = Warehouse.scratch(spark)
    folder_warehouse = Warehouse.scratch(session)
    ingest_files(table_warehouse, files_df)
    ingest_files(folder_warehouse, landing.files(), landing.record_lines)
    for table in (STG_PAYMENTS, STG_ORDERS, FILE_AUDIT, QUARANTINE):
        expected = collect_row_counts(table_warehouse.read(table).drop("file_id"))
        assert (
            expected
            and collect_row_counts(folder_warehouse.read(table).drop("file_id"))
            == expected
        )


def test_folder_ingestion_handles_arbitrary_file_names(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "payments in 100%"
    (landing_dir / "Orders").mkdir(parents=True)
    (landing_dir / "Orders" / "a b+[1]%20.csv").write_text(VALID_ORDERS_FILE["content"])
    (landing_dir / "payments.csv.gz").write_bytes(
        gzip.compress(PAYMENTS_FILE["content"].encode())
    )
    (landing_dir / "orders latin.csv").write_bytes(b"header\n\xe9,O9,2025-01-01,")
    (landing_dir / "notes.gz").write_text(
        "opening this would fail, as it is not compressed"
    )
    landing = LandingFolder(spark, landing_dir)
    for _ in range(2):
        ingest_files(warehouse, landing.files(), landing.record_lines)
    assert_rows(
        warehouse.read(FILE_AUDIT).select("object_name", "status", "staged_rows"),
        [
            ("Orders/a b+[1]%20.csv", "loaded", 2),
            ("payments.csv.gz", "loaded", 1),
            ("orders latin.csv", "rejected", 0),
            ("notes.gz", "skipped", 0),
        ],
    )
    assert [df.count() for df in warehouse.staging()] == [1, 2]
