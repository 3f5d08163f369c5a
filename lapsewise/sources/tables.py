"""Table definitions for each warehouse layer, plus the payment and order entities."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from lapsewise.functions.amounts import AMOUNT_TYPE, RATIO_TYPE, TOTAL_TYPE
from lapsewise.sources.schema import (
    BY_SEGMENT,
    Field,
    Partition,
    Table,
    by_month,
    optional,
    required,
)

NAMESPACES = ("staging", "dwh", "reporting", "ai_churn")

_PROVIDER_ID = required("provider_id", "string", "The provider; ids compare exactly")
_ORDER_ID = required("order_id", "string")
_ORDER_DATE = required("order_date", "date", "First day of the cycle")
_ORDER_TYPE = optional("order_type", "string")
_STAGED_AT = required("load_timestamp", "timestamp", "When the file was taken in")
_LOADED_AT = required("dw_load_timestamp", "timestamp", "When the row was first loaded")
_SNAPSHOT_DATE = required(
    "snapshot_date", "date", "No feature sees rows dated after this day"
)

# Each ingestion run writes its own partitions, so reruns overwrite rows instead of duplicating them.
_BY_LOAD = Partition("load_id", "bigint")
_BY_SNAPSHOT = Partition("snapshot_date", "date")

# Schemas of the payment and order landing files, in file column order.
PAYMENT_FILE_FIELDS = (
    required("payment_id", "string"),
    _PROVIDER_ID,
    required("payment_date", "date"),
    optional("copay_amount", AMOUNT_TYPE, "Paid by the patient"),
    optional("insurance_amount", AMOUNT_TYPE, "Paid by the insurer"),
    optional("total_amount", AMOUNT_TYPE, "Revenue: copay plus insurance"),
    optional("cost_amount", AMOUNT_TYPE, "Cost to serve"),
    optional("profit_amount", AMOUNT_TYPE, "Revenue minus cost"),
)
ORDER_FILE_FIELDS = (_PROVIDER_ID, _ORDER_ID, _ORDER_DATE, _ORDER_TYPE)

# Landing: input schemas only, never persisted.

LANDING_FILES = Table(
    "landing",
    "landing_files",
    "Uploaded objects with their whole content",
    (
        required("file_id", "bigint"),
        required("bucket", "string"),
        required("object_name", "string"),
        required("landed_at", "timestamp"),
        required("content", "string"),
    ),
    key=("file_id",),
)

LANDING_EVENTS = Table(
    "landing",
    "landing_events",
    "Notices that an upload finished, delivered at least once",
    (
        required("event_id", "bigint"),
        optional("bucket", "string"),
        optional("object_name", "string"),
        required("event_time", "timestamp"),
    ),
)

# Staging.

STG_PAYMENTS = Table(
    "staging",
    "stg_payments",
    "Every payment record of every accepted file",
    (*PAYMENT_FILE_FIELDS, _STAGED_AT),
    partitions=(_BY_LOAD, by_month("payment_date")),
)

STG_ORDERS = Table(
    "staging",
    "stg_orders",
    "Every order record of every accepted file",
    (*ORDER_FILE_FIELDS, optional("subscription_cycle_months", "bigint"), _STAGED_AT),
    partitions=(_BY_LOAD, by_month("order_date")),
)

FILE_AUDIT = Table(
    "staging",
    "file_audit",
    "What became of each file; a load is finished once it is listed here",
    (
        required("file_id", "bigint"),
        required("bucket", "string"),
        required("object_name", "string"),
        optional("entity", "string"),
        required("status", "string", "loaded, rejected or skipped"),
        required("staged_rows", "bigint"),
        optional("first_date", "date"),
        optional("last_date", "date"),
        _STAGED_AT,
        optional("revenue", TOTAL_TYPE, "Of the staged payments"),
    ),
    key=("file_id",),
    partitions=(_BY_LOAD,),
)

QUARANTINE = Table(
    "staging",
    "quarantined_records",
    "The records for which files were rejected",
    (
        required("file_id", "bigint"),
        required("line_number", "bigint"),
        required("entity", "string"),
        required(
            "reason",
            "string",
            "Such as unreadable, malformed, missing_required or bad_date",
        ),
        required("line", "string"),
    ),
    key=("file_id", "line_number"),
    partitions=(_BY_LOAD,),
)

NOTIFICATION_LOG = Table(
    "staging",
    "notice_log",
    "The outcome of each upload notice, for the deliveries that one load handled",
    (
        required("event_id", "bigint"),
        optional("bucket", "string"),
        optional("object_name", "string"),
        required("deliveries", "bigint"),
        optional("entity", "string"),
        required(
            "outcome", "string", "incomplete, unrouted, missing, rejected or loaded"
        ),
        required("rows_appended", "bigint"),
        optional("first_date", "date"),
        optional("last_date", "date"),
        optional("revenue_appended", TOTAL_TYPE),
        optional(
            "batch_id",
            "bigint",
            "The batch of the notice stream, if it came from there",
        ),
    ),
    key=("event_id",),
    partitions=(_BY_LOAD,),
)

# Dimensions and facts.

DIM_PROVIDERS = Table(
    "dwh",
    "dim_providers",
    "The known providers",
    (_PROVIDER_ID, _LOADED_AT),
    key=("provider_id",),
)

FACT_PAYMENTS = Table(
    "dwh",
    "fact_payments",
    "Payments; provider_id points to dim_providers",
    (*PAYMENT_FILE_FIELDS, _LOADED_AT),
    key=("payment_id",),
    partitions=(by_month("payment_date"),),
)

FACT_ORDERS = Table(
    "dwh",
    "fact_orders",
    "Orders; provider_id points to dim_providers",
    (
        _ORDER_ID,
        _PROVIDER_ID,
        _ORDER_DATE,
        _ORDER_TYPE,
        required(
            "subscription_cycle_months", "bigint", "3, 6, 9, or 0 for an unmapped type"
        ),
        _LOADED_AT,
    ),
    key=("order_id",),
    partitions=(by_month("order_date"),),
)

MERGE_LOG = Table(
    "dwh",
    "merge_log",
    "The merges of each warehouse load that finished, under the last ingest that it covered",
    (
        required("table_name", "string"),
        required("inserted", "bigint", "Rows inserted by the attempt that finished"),
        required("refused", "bigint"),
        required("merged_at", "timestamp"),
        required("load_id", "bigint"),
    ),
    key=("table_name", "load_id"),
    partitions=(_BY_LOAD,),
)

KNOWN_IDS = Table(
    "dwh",
    "known_ids",
    "The ids that a fact table held when a merging stream first started",
    (required("id", "string"),),
    key=("id",),
    partitions=(Partition("job", "string"), Partition("entity", "string")),
)

REJECTED_ROWS = Table(
    "dwh",
    "refused_rows",
    "Distinct staged rows that merges and corrections left out for lack of a required value",
    (
        required("entity", "string"),
        optional("key_value", "string"),
        required("missing_columns", "array<string>"),
        required("staged_row", "string", "The whole row as JSON"),
    ),
    partitions=(Partition("entity", "string"),),
)

REMOVED_ORDERS = Table(
    "dwh",
    "removed_orders",
    "Rows that a repair took out of fact_orders",
    (
        *FACT_ORDERS.fields,
        required("copies", "bigint", "How many such rows were removed"),
    ),
)

PROVIDER_CYCLE_HISTORY = Table(
    "dwh",
    "dim_provider_cycles",
    "Type 2 dimension: the periods that each provider spent on one cycle",
    (
        _PROVIDER_ID,
        required("version", "bigint"),
        required("cycle_months", "bigint"),
        required("valid_from", "date"),
        optional("valid_to", "date", "Exclusive; null for the current version"),
        required("is_current", "boolean"),
    ),
    key=("provider_id", "version"),
)

PROVIDER_REGISTRATIONS = Table(
    "dwh",
    "provider_registrations",
    "The providers that the staging streams added to dim_providers",
    (_PROVIDER_ID, _LOADED_AT, required("first_source", "string")),
    key=("provider_id",),
)

# Reporting.

PROVIDER_SEGMENTATION = Table(
    "reporting",
    "provider_segmentation",
    "Lifetime value, recency and current cycle of every provider",
    (
        _PROVIDER_ID,
        optional("revenue_total", TOTAL_TYPE),
        optional("total_cost_to_serve", TOTAL_TYPE),
        optional("profit_total", TOTAL_TYPE),
        optional("profit_margin", RATIO_TYPE),
        optional("payments_count", "bigint"),
        optional("cost_ratio", RATIO_TYPE),
        optional("orders_count", "bigint"),
        required("distinct_cycle_types", "array<bigint>"),
        optional("first_order_date", "date"),
        optional("last_order_date", "date"),
        optional("days_since_last_order", "bigint"),
        optional("first_payment_date", "date"),
        optional("last_payment_date", "date"),
        optional("days_since_last_payment", "bigint"),
        optional("current_cycle_months", "bigint"),
    ),
    key=("provider_id",),
)

PROVIDER_CYCLE_ANALYSIS = Table(
    "reporting",
    "provider_cycle_analysis",
    "Providers, revenue, cost and profit by subscription cycle and month",
    (
        required("cycle_months", "bigint"),
        required("month", "date"),
        required("providers_in_cycle_month", "bigint"),
        optional("cycle_revenue_total", TOTAL_TYPE),
        optional("cycle_cost_total", TOTAL_TYPE),
        optional("cycle_profit_total", TOTAL_TYPE),
        optional("cycle_profit_margin", RATIO_TYPE),
        required("payments_count", "bigint"),
    ),
    key=("cycle_months", "month"),
)

PROVIDER_MONTHS = Table(
    "reporting",
    "provider_months",
    "The provider-month detail from which the streamed cycle analysis is restated",
    (
        _PROVIDER_ID,
        required("month", "date"),
        optional("revenue_total", TOTAL_TYPE),
        optional("cost_total", TOTAL_TYPE),
        optional("profit_total", TOTAL_TYPE),
        required("payments_count", "bigint"),
        optional("cycle_months", "bigint"),
    ),
    key=("provider_id", "month"),
    partitions=(BY_SEGMENT, Partition("month", "date")),
)

PROVIDER_PAYMENT_TOTALS = Table(
    "reporting",
    "provider_payment_totals",
    "Lifetime payment totals of every provider that has paid",
    (
        _PROVIDER_ID,
        required("payments_count", "bigint"),
        optional("revenue_total", TOTAL_TYPE),
        optional("cost_total", TOTAL_TYPE),
        optional("profit_total", TOTAL_TYPE),
        required("first_payment_date", "date"),
        required("last_payment_date", "date"),
    ),
    key=("provider_id",),
    partitions=(BY_SEGMENT,),
)

PROVIDER_CURRENT_CYCLE = Table(
    "reporting",
    "provider_current_cycle",
    "The latest order of every provider that has ordered",
    (
        _PROVIDER_ID,
        required("last_order_id", "string"),
        required("last_order_date", "date"),
        required("current_cycle_months", "bigint"),
        required("expected_cycle_end_date", "date"),
    ),
    key=("provider_id",),
    partitions=(BY_SEGMENT,),
)

CYCLE_PROVIDER_SKETCHES = Table(
    "reporting",
    "cycle_provider_sketches",
    "HyperLogLog sketches of the providers in each cycle and month",
    (
        required("cycle_months", "bigint"),
        required("month", "date"),
        required("sketch", "binary"),
    ),
    key=("cycle_months", "month"),
)

# Churn.

_FEATURE_FIELDS = (
    optional("last_order_date", "date", "Date of the latest order up to the snapshot"),
    optional("days_since_last_order", "bigint", "Age of that order at the snapshot"),
    optional("last_cycle_months", "bigint", "Cycle of that order"),
    optional(
        "expected_last_cycle_end_date", "date", "The churn window opens after this day"
    ),
    optional(
        "total_revenue_last_90d",
        TOTAL_TYPE,
        "Revenue of the 90 days up to the snapshot",
    ),
    optional(
        "avg_profit_last_90d", RATIO_TYPE, "Mean profit per payment in those days"
    ),
    optional("num_payments_last_90d", "bigint", "Payment rows in those days"),
    optional(
        "total_orders_last_180d", "bigint", "Orders of the 180 days up to the snapshot"
    ),
    optional(
        "distinct_order_types_last_180d", "bigint", "Different types among those orders"
    ),
)

TRAINING_DATA = Table(
    "ai_churn",
    "ai_churn_training_data",
    "Point-in-time features and churn labels",
    (
        _PROVIDER_ID,
        _SNAPSHOT_DATE,
        required(
            "churn_label", "bigint", "0 if an order fell in the churn window, else 1"
        ),
        *_FEATURE_FIELDS,
        required(
            "feature_generation_timestamp", "timestamp", "Run time of the writing job"
        ),
    ),
    key=("provider_id", "snapshot_date"),
    partitions=(_BY_SNAPSHOT,),
)

PAYMENT_FEATURES = Table(
    "ai_churn",
    "payment_features",
    "The 90-day payment features at every month end",
    (
        _PROVIDER_ID,
        _SNAPSHOT_DATE,
        required("total_revenue_last_90d", TOTAL_TYPE),
        required("avg_profit_last_90d", RATIO_TYPE),
        required("num_payments_last_90d", "bigint"),
    ),
    key=("provider_id", "snapshot_date"),
    partitions=(BY_SEGMENT, _BY_SNAPSHOT),
)

WINDOW_HISTORY = Table(
    "ai_churn",
    "window_history",
    "Churn labels with the features of several trailing windows",
    (
        _PROVIDER_ID,
        _SNAPSHOT_DATE,
        required(
            "window_days",
            "bigint",
            "Length of the window that ends on the snapshot day",
        ),
        required("churn_label", "bigint"),
        required("total_revenue", TOTAL_TYPE),
        required("total_profit", TOTAL_TYPE),
        required("avg_profit", RATIO_TYPE),
        optional("profit_margin", RATIO_TYPE, "Null without revenue"),
        required("num_payments", "bigint"),
        required("total_orders", "bigint"),
        required("distinct_order_types", "bigint"),
    ),
    key=("provider_id", "snapshot_date", "window_days"),
    partitions=(_BY_SNAPSHOT,),
)

ORDER_TERMS = Table(
    "ai_churn",
    "order_terms",
    "The order that counts for each provider and day, from which alerts are restated",
    (
        _PROVIDER_ID,
        _ORDER_DATE,
        required("cycle_months", "bigint"),
        required("cycle_end_date", "date"),
    ),
    key=("provider_id", "order_date"),
    partitions=(BY_SEGMENT,),
)

CHURN_ALERTS = Table(
    "ai_churn",
    "churn_alerts",
    "Terms whose churn window has passed without a new order",
    (
        _PROVIDER_ID,
        required("last_order_date", "date"),
        required("cycle_months", "bigint"),
        required("churn_date", "date"),
        optional("returned_on", "date"),
    ),
    key=("provider_id", "last_order_date"),
    partitions=(BY_SEGMENT,),
)

CHURN_SCORES = Table(
    "ai_churn",
    "churn_scores",
    "The churn risk of every provider, with the features that it was given for",
    (
        _PROVIDER_ID,
        _SNAPSHOT_DATE,
        *_FEATURE_FIELDS,
        optional(
            "churn_probability", "double", "Null for providers that never ordered"
        ),
    ),
    key=("provider_id", "snapshot_date"),
    partitions=(_BY_SNAPSHOT,),
)

BACKTEST_REPORTS = Table(
    "ai_churn",
    "backtest_reports",
    "Out-of-time accuracy of the churn model beside its baselines",
    (
        _SNAPSHOT_DATE,
        required("predictor", "string"),
        required("providers", "bigint"),
        optional("mean_squared_error", "double"),
        optional("roc_area", "double"),
    ),
    key=("snapshot_date", "predictor"),
    partitions=(_BY_SNAPSHOT,),
)

STAGING_TABLES = (STG_PAYMENTS, STG_ORDERS)
STAR_TABLES = (DIM_PROVIDERS, FACT_PAYMENTS, FACT_ORDERS)


class Staging(NamedTuple):
    """DataFrames for the payment and order staging tables."""

    payments: DataFrame
    orders: DataFrame


class Star(NamedTuple):
    """DataFrames for the star schema: the provider dimension and both fact tables."""

    providers: DataFrame
    payments: DataFrame
    orders: DataFrame


@dataclass(frozen=True)
class Entity:
    """A business entity, with its file schema and its staging and fact tables."""

    name: str
    id_column: str
    date_column: str
    file_fields: tuple[Field, ...]
    staging: Table
    fact: Table

    @property
    def archive(self) -> Table:
        """The archive table for old staging rows already merged into the fact table."""
        comment = "Staged rows that the facts hold, under the load that brought them"
        return replace(self.staging, name=f"archived_{self.name}", comment=comment)

    @property
    def month_column(self) -> str:
        """The partition column that holds the month of the business date."""
        return by_month(self.date_column).name

    @property
    def value_columns(self) -> list[str]:
        """All fact table columns except the ID and the load timestamp."""
        return [
            c for c in self.fact.columns if c not in (self.id_column, _LOADED_AT.name)
        ]


PAYMENTS = Entity(
    "payments",
    "payment_id",
    "payment_date",
    PAYMENT_FILE_FIELDS,
    STG_PAYMENTS,
    FACT_PAYMENTS,
)
ORDERS = Entity(
    "orders", "order_id", "order_date", ORDER_FILE_FIELDS, STG_ORDERS, FACT_ORDERS
)

# In order of precedence: a file whose name matches both entities is routed to payments.
ENTITIES = (PAYMENTS, ORDERS)
