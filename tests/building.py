"""Test data builders. Each row is a dict that fits both its staging and its fact table schema."""

from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise import Warehouse
from lapsewise.session import create_small_dataframe
from lapsewise.sources import tables

PAYMENT_HEADER = ",".join(field.name for field in tables.PAYMENT_FILE_FIELDS)
ORDER_HEADER = ",".join(field.name for field in tables.ORDER_FILE_FIELDS)

day = date.fromisoformat


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_decimal(text):
    return None if text is None else Decimal(text)


RUN_TIME = utc_timestamp("2025-12-31")


def _load_times(loaded):
    return {
        "load_timestamp": utc_timestamp(loaded),
        "dw_load_timestamp": utc_timestamp(loaded),
    }


def provider(provider_id, loaded="2025-01-01"):
    return {"provider_id": provider_id, **_load_times(loaded)}


def make_payment(
    payment_id, provider_id, payment_date, total="10", loaded="2025-10-01", **amounts
):
    return {
        "payment_id": payment_id,
        "provider_id": provider_id,
        "payment_date": day(payment_date),
        **{
            f"{name}_amount": to_decimal(text)
            for name, text in {"total": total, **amounts}.items()
        },
        **_load_times(loaded),
    }


def order(
    order_id, provider_id, order_date, cycle=3, loaded="2025-10-01", order_type="plan"
):
    return {
        "order_id": order_id,
        "provider_id": provider_id,
        "order_date": day(order_date),
        "order_type": order_type,
        "subscription_cycle_months": cycle,
        **_load_times(loaded),
    }


def make_landing_file(file_id, name, *lines, landed_at="2025-12-20", bucket="uploads"):
    return {
        "file_id": file_id,
        "bucket": bucket,
        "object_name": name,
        "landed_at": utc_timestamp(landed_at),
        "content": "\n".join(lines),
    }


def make_landing_event(event_id, name, bucket="uploads"):
    return {
        "event_id": event_id,
        "bucket": bucket,
        "object_name": name,
        "event_time": RUN_TIME,
    }


def as_tuples(table, rows):
    return [tuple(row.get(column) for column in table.columns) for row in rows]


def make_df(spark, table, rows):
    return create_small_dataframe(spark, as_tuples(table, rows), table.ddl)


def star(spark, providers=(), payments=(), orders=()):
    table_rows = (
        [provider(provider_id) for provider_id in providers],
        payments,
        orders,
    )
    return tables.Star(
        *(make_df(spark, t, rows) for t, rows in zip(tables.STAR_TABLES, table_rows))
    )


def staging(spark, payments=(), orders=()):
    return tables.Staging(
        make_df(spark, tables.STG_PAYMENTS, payments),
        make_df(spark, tables.STG_ORDERS, orders),
    )


def add_extract_file(data_dir, table, rows):
    """Append a Parquet file to a table's extract."""
    extract_dir = Path(data_dir, f"{table.name}.parquet")
    extract_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )
    pq.write_table(
        arrow_table, extract_dir / f"part-{len(list(extract_dir.iterdir()))}.parquet"
    )


def get_table_path(warehouse, table):
    return Path(urlparse(warehouse.location(table.namespace, table.name)).path)


def list_data_files(warehouse, table):
    """Return the paths of a table's data files, relative to its directory."""
    table_dir = get_table_path(warehouse, table)
    return {path.relative_to(table_dir) for path in table_dir.rglob("*.parquet")}


@contextmanager
def stopped_before_writing(table):
    """Inject a failure just before the block writes to ``table``, and assert that it is raised."""
    original_insert = Warehouse._insert

    def insert_or_fail(warehouse, target, *args, **kwargs):
        if target == table:
            raise RuntimeError("stopped by the test")
        original_insert(warehouse, target, *args, **kwargs)

    with patch.object(Warehouse, "_insert", insert_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
