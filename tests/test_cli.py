"""End-to-end CLI tests of warehouse workflows. All landing files are synthetic."""

import gzip
import json

import pytest

from lapsewise.cli import main
from lapsewise.sources import tables
from tests.building import ORDER_HEADER, PAYMENT_HEADER, add_extract_file, day, order
from tests.comparing import assert_rows


@pytest.fixture
def command(warehouse):
    def run(*args):
        global_args = [
            "--warehouse",
            warehouse.location(),
            "--prefix",
            warehouse.prefix,
        ]
        return main([*global_args, "--run-time", "2025-10-01", *map(str, args)])

    return run


def test_end_to_end_from_ingestion_to_queries_and_scoring(
    command, warehouse, tmp_path, capsys
):
    orders = [
        "A,O1,2025-01-15,plan_3m",
        "A,O2,2025-05-01,plan_9m",
        "B,O3,2025-01-15,plan_3m",
    ]
    (tmp_path / "orders.csv").write_text("\n".join([ORDER_HEADER, *orders]))
    (tmp_path / "payments.csv").write_text(
        f"{PAYMENT_HEADER}\nP1,A,2025-01-20,20,80,100,60,40"
    )
    assert command("run", tmp_path, "--snapshot", "2025-09-30") == 0
    assert command("check") == 0

    query = (
        "--by provider_id --measures profit_margin --where current_cycle_months in 6,9"
    )
    command("explore", "provider_segmentation", *query.split(), "--formatted")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|A|40.0%|" in output and "|B|" not in output
    command("drill", "provider_segmentation", "days_since_last_payment=")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|B|3|NULL|" in output and "|A|" not in output
    command("analyze", "status", "--output", tmp_path / "status")
    status_df = warehouse.spark.read.csv(str(tmp_path / "status"), header=True)
    assert_rows(
        status_df.select("provider_id", "status"), [("A", "in_cycle"), ("B", "churned")]
    )

    command("backfill", "2025-01-01", "2025-02-28", "--observed-through", "2025-09-30")
    command("train", "first")
    command("score", "first")
    scores = {
        row.provider_id: row for row in warehouse.read(tables.CHURN_SCORES).collect()
    }
    assert scores["B"].snapshot_date == day("2025-09-30")
    assert scores["B"].churn_probability > 0.5

    (tmp_path / "orders 2.csv").write_text(f"{ORDER_HEADER}\nC,O4,2025-09-01,PLAN_12M")
    command("daily", tmp_path, "first")
    assert warehouse.read(tables.CHURN_SCORES).count() == 3
    assert command("reasons", "first") == 0
    command("remap", "stated")
    command("archive", "2100-01-01")
    assert_rows(warehouse.read(tables.STG_ORDERS).select("order_id"), [("O4",)])
    command("rollback", "2000-01-01", "2100-01-01")
    assert warehouse.read(tables.FACT_ORDERS).isEmpty()


def test_detects_and_repairs_duplicates_from_redelivered_notification(
    command, warehouse, tmp_path, capsys
):
    (tmp_path / "orders.csv").write_text(f"{ORDER_HEADER}\nA,O1,2025-01-15,plan_3m")
    event = {"event_id": 1, "bucket": f"file:{tmp_path}", "object_name": "orders.csv"}
    (tmp_path / "notices.json").write_text(f"{json.dumps(event)}\n" * 2)
    command("ingest", tmp_path, "--notices", tmp_path / "notices.json")
    command("load")
    assert command("check") == 1
    assert "repeated order ids: 1" in capsys.readouterr().out
    command("repair")
    assert warehouse.read(tables.FACT_ORDERS).count() == 1

    (tmp_path / "orders again.csv").write_text(
        f"{ORDER_HEADER}\nA,O1,2025-01-15,plan_6m"
    )
    command("ingest", tmp_path)
    command("correct", "orders", "--from-load", 2)
    command("report")
    current_cycle_df = warehouse.read(tables.PROVIDER_SEGMENTATION).select(
        "current_cycle_months"
    )
    assert_rows(current_cycle_df, [(6,)])


@pytest.mark.parametrize("announced", [False, True], ids=["listed", "announced"])
@pytest.mark.parametrize("subcommand", ["ingest", "watch"])
def test_processes_every_upload_and_isolates_failures(
    command, warehouse, tmp_path, subcommand, announced
):
    landing_dir = tmp_path / "landing"
    events_dir = tmp_path / "notices"
    events_dir.mkdir()

    def make_orders_csv(order_id, order_date="2025-01-15"):
        return f"{ORDER_HEADER}\nA,{order_id},{order_date},plan_3m\n".encode()

    def upload_and_ingest(batch_id, files):
        for name, content in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(content)
        bucket = f"file://{landing_dir}"
        events_file = events_dir / f"{batch_id}.json"
        events = (
            {"event_id": n, "bucket": bucket, "object_name": f}
            for n, f in enumerate(files)
        )
        events_file.write_text("\n".join(map(json.dumps, events)))
        source = events_dir if subcommand == "watch" else events_file
        command(subcommand, landing_dir, *["--notices", source] * announced)

    edge_case_files = {
        "_orders.csv": make_orders_csv("O1"),
        ".a/_b/c/d/.orders": make_orders_csv("O2"),
        "orders none": b"",
    }
    # Deliberately truncate one gzip file after many valid records.
    truncated_gzip = gzip.compress(
        make_orders_csv("O3") + b"A,O3,2025-01-15,\n" * 300_000
    )[:-20]
    upload_and_ingest(
        1,
        {
            **edge_case_files,
            "orders.csv.gz": truncated_gzip,
            "orders.csv": make_orders_csv("O4", "2025-02-30"),
        },
    )
    upload_and_ingest(2, {"orders.csv": make_orders_csv("O4")})
    assert_rows(
        warehouse.scan(tables.FILE_AUDIT).select(
            "load_id", "object_name", "status", "staged_rows"
        ),
        [
            (1, name, "loaded", int(bool(content)))
            for name, content in edge_case_files.items()
        ]
        + [(1, "orders.csv.gz", "rejected", 0), (1, "orders.csv", "rejected", 0)]
        + [(2, "orders.csv", "loaded", 1)],
    )
    assert_rows(
        warehouse.read(tables.STG_ORDERS).select("order_id"),
        [("O1",), ("O2",), ("O4",)],
    )
    reasons_df = warehouse.read(tables.QUARANTINE).select("reason")
    assert_rows(reasons_df, [("unreadable",), ("bad_date",)])


def test_follow_writes_churn_alerts(command, warehouse, tmp_path):
    add_extract_file(tmp_path, tables.FACT_ORDERS, [order("O1", "A", "2025-01-01")])
    command("follow", "churn-alerts", tmp_path)
    assert_rows(warehouse.read(tables.CHURN_ALERTS).select("provider_id"), [("A",)])


def test_unknown_field_is_a_usage_error(command, capsys):
    with pytest.raises(SystemExit):
        command("explore", "provider_cycle_analysis", "--by", "colour")
    assert "Unknown dimension ['colour']" in capsys.readouterr().err
