"""Parse file contents into typed, validated records and convert them to staging rows."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.amounts import AMOUNT_TYPE, coalesce_zero, total
from lapsewise.functions.csv_text import (
    is_blank,
    lines_without_header,
    parse_field,
    split_fields,
)
from lapsewise.functions.cycles import cycle_of
from lapsewise.operators.skew import repeat_rows
from lapsewise.operators.uploads import case_by_entity, with_entity
from lapsewise.sources.objects import READ_ERROR_LINE_NUMBER
from lapsewise.sources.schema import Field
from lapsewise.sources.tables import ENTITIES, QUARANTINE, Entity

# Lines are repartitioned in blocks of this size, so a large file is parsed by many tasks.
_LINES_PER_BLOCK = 1000

# Error reason for a non-empty field that fails to parse, by type, in order of precedence.
_TYPE_ERROR_REASONS = {"date": "bad_date", AMOUNT_TYPE: "bad_amount"}

_RAW_COLUMNS = [
    f"text_{i}" for i in range(max(len(entity.file_fields) for entity in ENTITIES))
]


def content_lines(files: DataFrame) -> DataFrame:
    """Explode each file into ``line_number`` and ``line``, skipping the header and blank lines.

    Lines are read from the ``content`` column. All other columns are passed through.
    """
    exploded_lines = F.posexplode(lines_without_header(F.col("content"))).alias(
        "position", "line"
    )
    return (
        files.select(
            *(column for column in files.columns if column != "content"), exploded_lines
        )
        .filter(~is_blank(F.col("line")))
        .repartition("file_id", F.expr(f"position DIV {_LINES_PER_BLOCK}"))
        .withColumn("line_number", F.col("position").cast("bigint") + 1)
        .drop("position")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines as CSV records, mapped by position to the declared fields of their ``entity``.

    The typed fields are in a struct named after the entity. An invalid record has a ``reason`` and
    keeps its raw ``line``.
    """
    raw_columns = {
        name: F.expr(f"nullif(get(fields, {i}), '')")
        for i, name in enumerate(_RAW_COLUMNS)
    }
    typed_columns = {
        _typed_column_name(entity, field): parse_field(raw, field.type)
        for entity in ENTITIES
        for field, raw in _get_raw_columns(entity).items()
    }
    read_error = F.when(F.col("line_number") == READ_ERROR_LINE_NUMBER, "unreadable")
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reason", read_error.otherwise(case_by_entity(_error_reason)))
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .select(*lines.columns, "reason", *map(_build_record_struct, ENTITIES))
    )


def _get_raw_columns(entity: Entity) -> dict[Field, Column]:
    return {field: F.col(_RAW_COLUMNS[i]) for i, field in enumerate(entity.file_fields)}


def _typed_column_name(entity: Entity, field: Field) -> str:
    return f"{entity.name}_{field.name}"


def _build_record_struct(entity: Entity) -> Column:
    typed_columns = (
        F.col(_typed_column_name(entity, field)).alias(field.name)
        for field in entity.file_fields
    )
    return F.when(F.col("entity") == entity.name, F.struct(*typed_columns)).alias(
        entity.name
    )


def _error_reason(entity: Entity) -> Column:
    raw_columns = _get_raw_columns(entity)
    is_well_formed = F.array_size("fields").eqNullSafe(
        len(raw_columns)
    ) & F.is_valid_utf8("line")
    missing_required = reduce(
        operator.or_, (raw.isNull() for f, raw in raw_columns.items() if f.required)
    )
    error = F.when(~is_well_formed, "malformed").when(
        missing_required, "missing_required"
    )
    for sql_type, reason in _TYPE_ERROR_REASONS.items():
        for field, raw in raw_columns.items():
            if field.type == sql_type:
                error = error.when(
                    raw.isNotNull() & F.isnull(_typed_column_name(entity, field)),
                    reason,
                )
    return error


def get_bad_records(records: DataFrame) -> DataFrame:
    """Return records that cause their file to be rejected, with line number, reason and raw text."""
    return records.filter(F.col("reason").isNotNull()).select(QUARANTINE.columns)


def to_staging_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """Convert an entity's records to staging rows, repeated ``deliveries`` times if that column exists."""
    df = records.filter(F.col("entity") == entity.name).select(
        "*", f"{entity.name}.*", F.col("landed_at").alias("load_timestamp")
    )
    if "order_type" in entity.staging.columns:
        df = df.withColumn("subscription_cycle_months", cycle_of(F.col("order_type")))
    if "deliveries" in records.columns:
        return repeat_rows(
            df.select(*entity.staging.columns, "deliveries"), "deliveries"
        )
    return df.select(entity.staging.columns)


def audit_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one audit row per file with its load status, row count, date range and revenue."""
    business_date = F.coalesce(
        *(f"{entity.name}.{entity.date_column}" for entity in ENTITIES)
    )
    delivery_count = (
        F.col("deliveries") if "deliveries" in records.columns else F.lit(1)
    )
    file_stats = records.groupBy("file_id").agg(
        F.count("reason").alias("faults"),
        F.sum(delivery_count).alias("staged_rows"),
        total(F.col("payments.total_amount") * delivery_count).alias("revenue"),
        F.min(business_date).alias("first_date"),
        F.max(business_date).alias("last_date"),
    )
    is_valid = coalesce_zero("faults") == 0
    status = (
        F.when(F.col("entity").isNull(), "skipped")
        .when(is_valid, "loaded")
        .otherwise("rejected")
    )
    return (
        with_entity(files)
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            "bucket",
            "object_name",
            "entity",
            status.alias("status"),
            coalesce_zero(F.when(is_valid, F.col("staged_rows"))).alias("staged_rows"),
            F.when(is_valid, F.col("first_date")).alias("first_date"),
            F.when(is_valid, F.col("last_date")).alias("last_date"),
            F.col("landed_at").alias("load_timestamp"),
            F.when(is_valid, F.col("revenue")).alias("revenue"),
        )
    )
