"""Semantic layer: a catalog of dimensions and measures over the two reporting tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.amounts import safe_divide
from lapsewise.functions.cycles import CHURN_WINDOW_DAYS
from lapsewise.functions.display import percent, whole_dollars, whole_number
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import PROVIDER_CYCLE_ANALYSIS, PROVIDER_SEGMENTATION

_COMPARISONS: dict[str, Callable[[Column, Any], Column]] = {
    "=": lambda field, value: field.eqNullSafe(value),
    "!=": lambda field, value: ~field.eqNullSafe(value),
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda field, values: field.isin(list(values))
    | field.isNull() & F.lit(None in values),
}


class UnknownFieldError(ValueError):
    """Raised when a request references a name that is not defined in the catalog."""


@dataclass(frozen=True)
class Measure:
    """An aggregate expression over a view's rows, with its display format."""

    aggregate: Callable[[], Column]
    display: Callable[[Column], Column] = whole_number


@dataclass(frozen=True)
class Filter:
    """A predicate on a dimension or measure. '=', '!=' and 'in' are null-safe."""

    field: str
    comparison: str
    value: Any

    def test(self, field: Column) -> Column:
        """Return a boolean column indicating whether ``field`` satisfies the predicate."""
        _validate_names([self.comparison], _COMPARISONS, "comparison")
        return _COMPARISONS[self.comparison](field, self.value)


@dataclass(frozen=True)
class View:
    """The queryable fields of a table. Dimensions are SQL expressions over its columns."""

    table: Table
    dimensions: Mapping[str, str]
    measures: Mapping[str, Measure]
    measure_sets: Mapping[str, Sequence[str]]
    drill_fields: Sequence[str]


@dataclass(frozen=True)
class Request:
    """A query against the view named ``view``. Measures may include measure sets."""

    view: str
    dimensions: Sequence[str] = ()
    measures: Sequence[str] = ("kpis",)
    filters: Sequence[Filter] = ()


def _sum_measure(
    column: str, formatter: Callable[[Column], Column] = whole_number
) -> Measure:
    return Measure(lambda: F.sum(column), formatter)


def _ratio_measure(numerator: str, denominator: str) -> Measure:
    return Measure(lambda: safe_divide(F.sum(numerator), F.sum(denominator)), percent)


def _window_bucket_sql(days_column: str) -> str:
    return f"{days_column} - pmod({days_column}, {CHURN_WINDOW_DAYS})"


SEGMENTATION = View(
    PROVIDER_SEGMENTATION,
    dimensions={
        "provider_id": "provider_id",
        "current_cycle_months": "current_cycle_months",
        "days_since_last_order": "days_since_last_order",
        "days_since_last_payment": "days_since_last_payment",
        "order_recency_from": _window_bucket_sql("days_since_last_order"),
        "payment_recency_from": _window_bucket_sql("days_since_last_payment"),
    },
    measures={
        "providers": Measure(lambda: F.count("*")),
        "revenue_total": _sum_measure("revenue_total", whole_dollars),
        "total_cost_to_serve": _sum_measure("total_cost_to_serve", whole_dollars),
        "profit_total": _sum_measure("profit_total", whole_dollars),
        "profit_margin": _ratio_measure("profit_total", "revenue_total"),
        "cost_ratio": _ratio_measure("total_cost_to_serve", "revenue_total"),
        "payments_count": _sum_measure("payments_count"),
        "orders_count": _sum_measure("orders_count"),
    },
    # Measures and drill-through columns for the provider dashboard.
    measure_sets={
        "kpis": (
            "revenue_total",
            "total_cost_to_serve",
            "profit_total",
            "profit_margin",
            "payments_count",
            "orders_count",
        )
    },
    drill_fields=(
        "provider_id",
        "current_cycle_months",
        "revenue_total",
        "total_cost_to_serve",
        "profit_total",
        "payments_count",
        "orders_count",
        "days_since_last_order",
        "days_since_last_payment",
    ),
)

CYCLE_ANALYSIS = View(
    PROVIDER_CYCLE_ANALYSIS,
    dimensions={
        "cycle_months": "cycle_months",
        "month": "month",
        "year_month": "date_format(month, 'yyyy-MM')",
        "year": "CAST(year(month) AS bigint)",
    },
    measures={
        "cycle_revenue_total": _sum_measure("cycle_revenue_total", whole_dollars),
        "cycle_cost_total": _sum_measure("cycle_cost_total", whole_dollars),
        "cycle_profit_total": _sum_measure("cycle_profit_total", whole_dollars),
        "cycle_profit_margin": _ratio_measure(
            "cycle_profit_total", "cycle_revenue_total"
        ),
        "payments_count": _sum_measure("payments_count"),
        # Over several months this counts provider-months, not distinct providers.
        "providers_in_cycle_month": _sum_measure("providers_in_cycle_month"),
    },
    # Measures for the cycle dashboard.
    measure_sets={
        "kpis": (
            "cycle_revenue_total",
            "cycle_cost_total",
            "cycle_profit_total",
            "cycle_profit_margin",
            "payments_count",
            "providers_in_cycle_month",
        )
    },
    drill_fields=PROVIDER_CYCLE_ANALYSIS.columns,
)

VIEWS = {view.table.name: view for view in (SEGMENTATION, CYCLE_ANALYSIS)}


def _validate_names(
    names: Iterable[str], valid_names: Iterable[str], kind: str
) -> None:
    unknown = sorted(set(names) - set(valid_names))
    if unknown:
        raise UnknownFieldError(
            f"Unknown {kind} {unknown}; choose from {sorted(valid_names)}."
        )


def get_view(name: str) -> View:
    """Return the view for the named reporting table."""
    _validate_names([name], VIEWS, "view")
    return VIEWS[name]


def resolve_measures(view: View, requested: Sequence[str]) -> list[str]:
    """Expand measures and measure sets into a deduplicated list of measure names."""
    _validate_names(requested, [*view.measures, *view.measure_sets], "measure")
    names = (name for item in requested for name in view.measure_sets.get(item, [item]))
    return list(dict.fromkeys(names))


def _apply_filters(view: View, rows: DataFrame, filters: Iterable[Filter]) -> DataFrame:
    for condition in filters:
        rows = rows.filter(condition.test(F.expr(view.dimensions[condition.field])))
    return rows


def explore(
    view: View,
    rows: DataFrame,
    dimensions: Sequence[str] = (),
    measures: Sequence[str] = ("kpis",),
    filters: Sequence[Filter] = (),
) -> DataFrame:
    """Aggregate measures by dimensions, filtering on dimensions (WHERE) and measures (HAVING)."""
    dimensions, output_measures = list(dict.fromkeys(dimensions)), resolve_measures(
        view, measures
    )
    _validate_names(dimensions, view.dimensions, "dimension")
    _validate_names(
        (f.field for f in filters), [*view.dimensions, *view.measures], "filter field"
    )
    if not dimensions and not output_measures:
        raise ValueError("Ask for at least one dimension or measure.")
    measure_filters = [f for f in filters if f.field in view.measures]
    required_measures = dict.fromkeys(
        [*output_measures, *(f.field for f in measure_filters)]
    )
    keys = [F.expr(view.dimensions[name]).alias(name) for name in dimensions]
    aggregates = [
        view.measures[name].aggregate().alias(name) for name in required_measures
    ]
    rows = _apply_filters(
        view, rows, (f for f in filters if f.field in view.dimensions)
    )
    result = (
        rows.groupBy(keys).agg(*aggregates)
        if aggregates
        else rows.select(keys).distinct()
    )
    for condition in measure_filters:
        result = result.filter(condition.test(F.col(condition.field)))
    return result.select(*dimensions, *output_measures)


def drill_through(
    view: View, rows: DataFrame, dimension_values: Mapping[str, Any]
) -> DataFrame:
    """Return all detail rows for the report cell identified by ``dimension_values``."""
    _validate_names(dimension_values, view.dimensions, "dimension")
    filters = (
        Filter(dimension, "=", value) for dimension, value in dimension_values.items()
    )
    return _apply_filters(view, rows, filters).select(*view.drill_fields)


def format_measure(view: View, measure: str) -> Column:
    """Format one measure column of an ``explore`` result for dashboard display."""
    _validate_names([measure], view.measures, "measure")
    return view.measures[measure].display(F.col(measure))


def formatted(view: View, result: DataFrame) -> DataFrame:
    """Format every measure in an ``explore`` result for dashboard display."""
    measures = (name for name in result.columns if name in view.measures)
    return result.withColumns({name: format_measure(view, name) for name in measures})


def unpivot_result(view: View, result: DataFrame) -> DataFrame:
    """Unpivot an ``explore`` result to one row per value, so all results share one schema.

    A result without measures yields one row per group, with nulls for measure, value and label.
    """

    def build_cell(name: str | None, value: Column, label: Column) -> Column:
        return F.struct(
            F.lit(name).cast("string").alias("measure"),
            value.cast("decimal(38,9)").alias("value"),
            label.cast("string").alias("label"),
        )

    dimensions = [name for name in result.columns if name in view.dimensions]
    measures = [name for name in result.columns if name in view.measures]
    cells = [
        build_cell(name, F.col(name), format_measure(view, name)) for name in measures
    ]
    return result.select(
        F.lit(view.table.name).alias("view_name"),
        F.to_json(F.struct(*dimensions), {"ignoreNullFields": "false"}).alias(
            "dimensions"
        ),
        F.inline(F.array(*cells or [build_cell(None, F.lit(None), F.lit(None))])),
    )
