"""Tests for warehouse table layout, constraints and crash recovery."""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lapsewise import Warehouse
from lapsewise.operators.dated import filter_date_range
from lapsewise.plans.ingest import ingest_files
from lapsewise.plans.install import create_tables, import_rows
from lapsewise.session import get_shared_dir, unique_name
from lapsewise.sources.landing import LandingFolder
from lapsewise.sources.paths import StoragePath
from lapsewise.sources.tables import (
    DIM_PROVIDERS,
    FACT_ORDERS,
    FILE_AUDIT,
    NAMESPACES,
    TRAINING_DATA,
)
from lapsewise.sources.warehouse import UnfinishedWriteError
from tests.building import (
    as_tuples,
    day,
    get_table_path,
    make_df,
    order,
    provider,
    stopped_before_writing,
    list_data_files,
)
from tests.comparing import assert_rows

JANUARY_ORDERS = [
    order(f"J{provider_id}", provider_id, "2025-01-31") for provider_id in "CAB"
]
FEBRUARY_ORDERS = [order("F", "A", "2025-02-01", order_type=None)]


@pytest.fixture
def filled(spark, warehouse):
    import_rows(
        warehouse,
        {FACT_ORDERS: make_df(spark, FACT_ORDERS, JANUARY_ORDERS + FEBRUARY_ORDERS)},
    )
    return warehouse


def reopen_in_new_catalog(warehouse):
    return Warehouse(warehouse.spark, warehouse.location(), unique_name("reopened"))


def test_facts_are_partitioned_by_month_and_sorted_by_provider(filled):
    january_file, february_file = sorted(list_data_files(filled, FACT_ORDERS))
    assert january_file.parent.name == "order_month=2025-01-01"
    assert february_file.parent.name == "order_month=2025-02-01"
    arrow_table = pq.ParquetFile(
        get_table_path(filled, FACT_ORDERS) / january_file
    ).read()
    assert arrow_table["provider_id"].to_pylist() == ["A", "B", "C"]


def test_create_tables_recovers_existing_data_without_metastore(spark, filled):
    reopened = reopen_in_new_catalog(filled)
    create_tables(reopened)
    assert_rows(
        reopened.read(FACT_ORDERS),
        as_tuples(FACT_ORDERS, JANUARY_ORDERS + FEBRUARY_ORDERS),
    )
    assert all(
        spark.catalog.databaseExists(reopened.prefix + name) for name in NAMESPACES
    )
    assert reopened.read(TRAINING_DATA).dtypes == [
        (f.name, f.type) for f in TRAINING_DATA.fields
    ]


def test_import_rejects_non_empty_table(spark, filled):
    with pytest.raises(ValueError, match="Only empty tables"):
        import_rows(filled, {FACT_ORDERS: make_df(spark, FACT_ORDERS, JANUARY_ORDERS)})


def test_namespace_cannot_map_to_two_locations(spark, filled, tmp_path):
    with pytest.raises(ValueError, match="use another prefix"):
        Warehouse(spark, tmp_path, filled.prefix).read(FACT_ORDERS)


def test_date_range_filter_prunes_month_partitions(filled):
    january_file = min(list_data_files(filled, FACT_ORDERS))
    (get_table_path(filled, FACT_ORDERS) / january_file).write_text(
        "deliberately corrupted for the test"
    )
    filtered_df = filter_date_range(
        filled.scan(FACT_ORDERS), "order_date", first=day("2025-02-01")
    )
    assert_rows(filtered_df.select("order_id"), [("F",)])


def test_null_in_required_column_fails_write_and_preserves_existing_rows(
    spark, warehouse
):
    warehouse.replace(DIM_PROVIDERS, make_df(spark, DIM_PROVIDERS, [provider("A")]))
    with pytest.raises(Exception, match="dim_providers.provider_id is required"):
        warehouse.replace(
            DIM_PROVIDERS, make_df(spark, DIM_PROVIDERS, [provider(None)])
        )
    assert_rows(warehouse.read(DIM_PROVIDERS).select("provider_id"), [("A",)])


def test_empty_overwrite_clears_only_target_partition(spark, filled):
    february_file = max(list_data_files(filled, FACT_ORDERS))
    filled.replace(
        FACT_ORDERS, make_df(spark, FACT_ORDERS, []), order_month=[day("2025-01-01")]
    )
    assert_rows(filled.read(FACT_ORDERS), as_tuples(FACT_ORDERS, FEBRUARY_ORDERS))
    assert list_data_files(filled, FACT_ORDERS) == {february_file}


def test_next_writer_completes_interrupted_overwrite(filled):
    with stopped_before_writing(FACT_ORDERS):
        filled.replace(
            FACT_ORDERS, filled.read(FACT_ORDERS).filter("provider_id = 'A'")
        )
    shutil.rmtree(get_table_path(filled, FACT_ORDERS) / "order_month=2025-01-01")

    reopened = reopen_in_new_catalog(filled)
    with pytest.raises(UnfinishedWriteError):
        reopened.read(FACT_ORDERS)
    reopened.prepare(FACT_ORDERS)
    assert_rows(reopened.read(FACT_ORDERS).select("order_id"), [("JA",), ("F",)])


def test_append_does_not_commit_temp_files_from_killed_append(spark, filled):
    table_path = get_table_path(filled, FACT_ORDERS)
    partition = "order_month=2025-01-01"
    shutil.copytree(
        table_path / partition,
        table_path / "_temporary/0/task_202501010000_0001_m_000000" / partition,
    )
    filled.append(FACT_ORDERS, make_df(spark, FACT_ORDERS, FEBRUARY_ORDERS))
    assert_rows(
        filled.read(FACT_ORDERS),
        as_tuples(FACT_ORDERS, JANUARY_ORDERS + FEBRUARY_ORDERS * 2),
    )


def test_files_committed_by_failed_append_are_visible(spark, filled):
    table_path = get_table_path(filled, FACT_ORDERS)
    with pytest.raises(Exception, match="order_id is required"):
        filled.append(
            FACT_ORDERS, make_df(spark, FACT_ORDERS, [order(None, "A", "2025-03-01")])
        )
    shutil.copytree(
        table_path / "order_month=2025-02-01", table_path / "order_month=2025-03-01"
    )
    assert filled.read(FACT_ORDERS).count() == len(JANUARY_ORDERS + FEBRUARY_ORDERS * 2)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_files_within_month_are_range_partitioned_by_provider(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    orders_df = session.range(20_000).selectExpr(
        "string(id) AS order_id",
        "if(id % 10 < 3, '500', string(hash(id) % 1000)) AS provider_id",
        "DATE '2025-01-01' AS order_date",
        "'plan' AS order_type",
        "3 AS subscription_cycle_months",
        "TIMESTAMP '2025-01-01' AS dw_load_timestamp",
    )
    warehouse = Warehouse.scratch(session)
    warehouse.append(FACT_ORDERS, orders_df)
    files = get_table_path(warehouse, FACT_ORDERS).rglob("*.parquet")
    ids_per_file = [
        pq.ParquetFile(file).read()["provider_id"].to_pylist() for file in files
    ]
    ids_per_file.sort(key=lambda ids: (ids[0], ids[-1]))
    assert sum(ids_per_file, []) == sorted(
        row.provider_id for row in orders_df.collect()
    )
    assert len(ids_per_file) == 8 and sum("500" in ids for ids in ids_per_file) >= 3


def test_last_load_id_avoids_directory_listing(warehouse, monkeypatch):
    assert warehouse.last_load_id() == 0
    monkeypatch.setattr(StoragePath, "children", None)
    for load_id in range(1, 10):
        (get_table_path(warehouse, FILE_AUDIT) / f"load_id={load_id}").mkdir(
            parents=True
        )
        assert warehouse.last_load_id() == load_id


def test_scratch_warehouse_cleans_up_files_namespaces_and_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    (tmp_path / "orders.csv").write_text("header\nA,O1,2025-01-01,")
    with Warehouse.scratch(session) as warehouse:
        landing = LandingFolder(session, tmp_path)
        ingest_files(warehouse, landing.files(), landing.record_lines)
        assert session.catalog.databaseExists(f"{warehouse.prefix}staging")
    assert not session.catalog.databaseExists(f"{warehouse.prefix}staging")
    assert not warehouse.root.exists()
    assert session.conf.getAll == original_conf
