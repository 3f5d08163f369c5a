"""File-level operations on landed files: routing, notification tracking and pre-load checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.amounts import TOTAL_TYPE, coalesce_zero, total
from lapsewise.functions.csv_text import extract_header_line, parse_header_names
from lapsewise.operators.skew import salted_join
from lapsewise.sources.tables import ENTITIES, Entity

_OBJECT_KEY_COLUMNS = ["bucket", "object_name"]


def infer_entity(object_name: Column) -> Column:
    """Return the entity named anywhere in the object path (case-insensitive), or null if none."""
    return F.coalesce(
        *(F.when(object_name.rlike(f"(?i){e.name}"), e.name) for e in ENTITIES)
    )


def case_by_entity(build_expr: Callable[[Entity], Column]) -> Column:
    """Build a CASE expression that selects the ``build_expr`` result for each row's ``entity``."""
    first, *others = ENTITIES
    case_expr = F.when(F.col("entity") == first.name, build_expr(first))
    for entity in others:
        case_expr = case_expr.when(F.col("entity") == entity.name, build_expr(entity))
    return case_expr


def with_entity(files: DataFrame) -> DataFrame:
    """Add an ``entity`` column, which is null for files that cannot be routed."""
    return files.withColumn("entity", infer_entity(F.col("object_name")))


def route_files(files: DataFrame, *entities: Entity) -> DataFrame:
    """Add an ``entity`` column and filter to the given entities (all entities by default)."""
    return with_entity(files).filter(
        F.col("entity").isin([e.name for e in entities or ENTITIES])
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Compare each routed file's header with the declared schema.

    Loads bind fields by position, so the columns of a 'reordered' file are silently swapped, and
    a 'different' header may be a data row that the load would drop.
    """
    actual = F.col("names")
    expected = F.col("expected")
    header_status = (
        F.when(F.size(actual) == 0, "empty")
        .when(actual == expected, "match")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    return (
        route_files(files)
        .withColumns(
            {
                "names": F.coalesce(
                    parse_header_names(extract_header_line(F.col("content"))), F.array()
                ),
                "expected": case_by_entity(
                    lambda e: F.lit([field.name for field in e.file_fields])
                ),
            }
        )
        .select(
            "file_id",
            "entity",
            header_status.alias("verdict"),
            F.size(actual).cast("bigint").alias("field_count"),
            F.size(F.array_except(expected, actual))
            .cast("bigint")
            .alias("missing_names"),
        )
    )


def hash_file_contents(files: DataFrame) -> DataFrame:
    """Return routed, non-empty files with a SHA-256 digest in place of their content."""
    return (
        route_files(files)
        .filter(F.col("content") != "")
        .select(
            "file_id",
            "object_name",
            "landed_at",
            F.sha2("content", 256).alias("digest"),
            F.octet_length("content").cast("bigint").alias("size_bytes"),
        )
    )


def find_duplicate_uploads(hashed_files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, with the original file's ID."""
    duplicate_digests = (
        hashed_files.groupBy("digest")
        .agg(
            F.min(F.struct("landed_at", "file_id"))["file_id"].alias(
                "original_file_id"
            ),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        salted_join(hashed_files, duplicate_digests, ["digest"], "inner")
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "object_name", "original_file_id", "copies", "size_bytes")
    )


def _has_object_key() -> Column:
    return F.coalesce(
        (F.col("bucket") != "") & (F.col("object_name") != ""), F.lit(False)
    )


def _count_deliveries(notifications: DataFrame) -> DataFrame:
    return (
        notifications.filter(_has_object_key())
        .groupBy(_OBJECT_KEY_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
    )


def get_notified_files(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Return routed files referenced by notifications, with each file's ``deliveries`` count."""
    return route_files(files).join(
        _count_deliveries(notifications), _OBJECT_KEY_COLUMNS
    )


def get_unnotified_files(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Return routed files with no valid notification, which event-driven ingestion never loads."""
    return (
        route_files(files)
        .join(_count_deliveries(notifications), _OBJECT_KEY_COLUMNS, "left_anti")
        .select("file_id", *_OBJECT_KEY_COLUMNS, "entity", "landed_at")
    )


def get_notification_outcomes(
    notifications: DataFrame, files: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return each notification's outcome, using the load ``audit`` of the notified files."""
    events = notifications.groupBy("event_id", *_OBJECT_KEY_COLUMNS).agg(
        F.count("*").alias("deliveries")
    )
    load_results = (
        get_notified_files(notifications, files)
        .select("file_id", *_OBJECT_KEY_COLUMNS, "deliveries")
        .join(audit.drop(*_OBJECT_KEY_COLUMNS), "file_id")
        .select(
            *_OBJECT_KEY_COLUMNS,
            "status",
            "first_date",
            "last_date",
            F.expr("staged_rows DIV deliveries").alias("records"),
            F.expr("CAST(revenue / deliveries AS decimal(28,2))").alias("revenue"),
        )
    )
    outcome = (
        F.when(~_has_object_key(), "incomplete")
        .when(F.col("entity").isNull(), "unrouted")
        .otherwise(F.coalesce("status", F.lit("missing")))
    )
    return with_entity(
        salted_join(events, load_results, _OBJECT_KEY_COLUMNS, "left")
    ).select(
        "event_id",
        *_OBJECT_KEY_COLUMNS,
        "deliveries",
        F.when(_has_object_key(), F.col("entity")).alias("entity"),
        outcome.alias("outcome"),
        coalesce_zero(F.col("records") * F.col("deliveries")).alias("rows_appended"),
        "first_date",
        "last_date",
        (F.col("revenue") * F.col("deliveries"))
        .cast(TOTAL_TYPE)
        .alias("revenue_appended"),
    )


def summarize_notifications(delivery_log: DataFrame) -> DataFrame:
    """Aggregate logged deliveries into one row per notification, with its latest outcome."""
    return delivery_log.groupBy("event_id", *_OBJECT_KEY_COLUMNS).agg(
        F.sum("deliveries").alias("deliveries"),
        F.max("entity").alias("entity"),
        F.max_by("outcome", "load_id").alias("outcome"),
        F.sum("rows_appended").alias("rows_appended"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        total("revenue_appended").alias("revenue_appended"),
    )
