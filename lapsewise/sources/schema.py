"""Classes and helpers for declaring table schemas and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables consist mostly of IDs and amounts, which Spark's default codec, Snappy, compresses poorly.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Field:
    """A column definition. Writes fail if a required column contains a null."""

    name: str
    type: str
    required: bool = False
    comment: str = ""


@dataclass(frozen=True)
class Partition:
    """A partition column, derived from ``source`` by a SQL ``expression`` or given in the input."""

    name: str
    type: str
    source: str | None = None
    expression: str | None = None


BY_SEGMENT = Partition("segment", "int")

_JOURNAL_FIELDS = (
    Field(
        "batch_id", "bigint", True, "The batch that recorded this version of the row"
    ),
    Field("withdrawn", "boolean", True, "Whether the key has no row as of that batch"),
)


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` declares the grain; uniqueness is not enforced.

    A table partitioned ``BY_SEGMENT`` is a journal (changelog) of row versions. For each key, the
    version from the latest batch is current unless it is a tombstone (``withdrawn``).
    """

    namespace: str
    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitions: tuple[Partition, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.fields if field.required]

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, outermost first."""
        return [partition.name for partition in self.partitions]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        """The declared fields, plus the versioning fields if the table is a journal."""
        return self.fields + (_JOURNAL_FIELDS if BY_SEGMENT in self.partitions else ())

    @property
    def file_fields(self) -> list[Field]:
        """The fields stored in the data files rather than in partition directory names."""
        return [
            field
            for field in self.stored_fields
            if field.name not in self.partition_columns
        ]

    @property
    def cluster_columns(self) -> list[str]:
        """The sort columns within each file: ``provider_id`` if present, otherwise the key."""
        return ["provider_id"] if "provider_id" in self.columns else list(self.key)

    @property
    def ddl(self) -> str:
        """The declared columns as a DDL schema string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the partition columns derived from the declared columns."""
        derived_columns = {
            p.name: F.expr(p.expression) for p in self.partitions if p.expression
        }
        return df.withColumns(derived_columns) if derived_columns else df

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the storage schema, enforcing NOT NULL and placing partition columns last."""
        return self.with_partitions(df).selectExpr(
            *(self._checked(field) for field in self.file_fields),
            *(
                self._checked(Field(p.name, p.type, required=True))
                for p in self.partitions
            ),
        )

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the journal row with the highest ``batch_id`` per key, including tombstones."""
        row = F.struct(
            *(field.name for field in self.stored_fields if field.name not in self.key)
        )
        latest_versions = versions.groupBy(*self.key).agg(
            F.max_by(row, "batch_id").alias("row")
        )
        return latest_versions.select(*self.key, "row.*")

    def current(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, dropping a journal's old versions and tombstones."""
        if BY_SEGMENT in self.partitions:
            df = self.latest(df).filter(~F.col("withdrawn"))
        return df.select(self.columns)

    def _checked(self, field: Field) -> str:
        # Spark accepts NOT NULL on file-based tables but does not enforce it.
        expr = f"CAST({field.name} AS {field.type})"
        if field.required:
            expr = (
                f"coalesce({expr}, raise_error('{self.name}.{field.name} is required'))"
            )
        return f"{expr} AS {field.name}"


def required(name: str, sql_type: str, comment: str = "") -> Field:
    """Declare a non-nullable column."""
    return Field(name, sql_type, True, comment)


def optional(name: str, sql_type: str, comment: str = "") -> Field:
    """Declare a nullable column."""
    return Field(name, sql_type, False, comment)


def by_month(date_column: str) -> Partition:
    """Declare a monthly partition column, e.g. ``payment_month`` derived from ``payment_date``."""
    name = date_column.removesuffix("_date") + "_month"
    return Partition(name, "date", date_column, f"trunc({date_column}, 'month')")
