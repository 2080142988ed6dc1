"""Resolve the requested dimensions and join them to a fact table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, expr, last_day, sequence, transform

from tallyhouse.functions.dates import literal, period_start
from tallyhouse.metrics.definitions import (
    ENTITIES,
    ITEMS,
    ORDERS,
    JOINABLE_ENTITIES,
    Measure,
)
from tallyhouse.models.star import Star
from tallyhouse.operators.joins import count_duplicates, skew_join


class MetricRequestError(ValueError):
    """Raised when a metric request uses an unknown name or would produce incorrect results."""


@dataclass(frozen=True)
class Filter:
    """A row filter that applies the predicate ``holds`` to ``dimension``."""

    dimension: str
    holds: Callable[[Column], Column]


def one_of(dimension: str, *values: object) -> Filter:
    """Build a filter that matches any of the given values."""
    return Filter(dimension, lambda column: column.isin(*values))


def since(dimension: str, start_date: date) -> Filter:
    """Build a filter for periods that start on or after ``start_date``."""
    return Filter(dimension, lambda column: column >= literal(start_date))


def until(dimension: str, end_date: date) -> Filter:
    """Build a filter for periods that start on or before ``end_date``."""
    return Filter(dimension, lambda column: column <= literal(end_date))


@dataclass(frozen=True)
class ResolvedDimension:
    """A dimension resolved to its entity and, for time dimensions, its grain."""

    entity: str
    name: str
    grain: str | None

    def value(self) -> Column:
        dimension = ENTITIES[self.entity].dimensions[self.name]
        column = col(dimension.column)
        if self.grain:
            return period_start(column, self.grain)
        return dimension.rule(column) if dimension.rule else column


def resolve_dimension(fact: str, path: str, default_grain: str) -> ResolvedDimension:
    """Resolve ``[entity__]dimension[__grain]`` for a fact, defaulting to the nearest entity."""
    parts = path.split("__")
    entities = [parts.pop(0)] if len(parts) > 1 and parts[0] in ENTITIES else ENTITIES
    name = parts[0]
    grain = "__".join(parts[1:]) or None

    candidates = [entity for entity in entities if name in ENTITIES[entity].dimensions]
    if not candidates:
        raise MetricRequestError(f"unknown dimension {path}")
    entity = next(
        (entity for entity in JOINABLE_ENTITIES[fact] if entity in candidates), None
    )
    if entity is None:
        raise MetricRequestError(f"{path} would count rows of {fact} more than once")

    supported_grains = ENTITIES[entity].dimensions[name].grains
    grain = grain or (default_grain if supported_grains else None)
    if grain and grain not in supported_grains:
        raise MetricRequestError(f"dimension {name} has no grain {grain}")
    return ResolvedDimension(entity, name, grain)


def slice_fact(
    star: Star,
    measures: Mapping[str, Measure],
    dimensions: Mapping[str, str],
    grain: str,
    where: Sequence[Filter],
) -> DataFrame:
    """Return filtered, possibly pre-aggregated rows of one fact, ready to group by ``dimensions``.

    The keys of ``measures`` and ``dimensions`` are the output column names. Only entities used by
    the request are joined, and unmatched fact rows are kept with null dimension values.
    """
    (fact,) = {measure.fact for measure in measures.values()}
    filters = {f"_filter_{index}": dim_filter for index, dim_filter in enumerate(where)}
    paths = {
        **dimensions,
        **{name: dim_filter.dimension for name, dim_filter in filters.items()},
    }
    columns_by_entity: dict[str, list[Column]] = {
        entity: [] for entity in JOINABLE_ENTITIES[fact]
    }
    for name, path in paths.items():
        dimension = resolve_dimension(fact, path, grain)
        columns_by_entity[dimension.entity].append(dimension.value().alias(name))

    primary_entity, *foreign_entities = columns_by_entity
    join_entities = [entity for entity in foreign_entities if columns_by_entity[entity]]
    sum_columns = [name for name, measure in measures.items() if not measure.distinct]
    df = _prune_month_partitions(star, fact, grain, where).select(
        *(ENTITIES[entity].key for entity in join_entities),
        *columns_by_entity[primary_entity],
        *(
            expr(f"{measure.expression} AS {name}")
            for name, measure in measures.items()
        ),
    )
    for name in join_entities:
        entity = ENTITIES[name]
        entity_df = count_duplicates(
            _get_entity_rows(star, entity.model).select(
                entity.key, *columns_by_entity[name]
            )
        )
        if name == join_entities[-1]:
            df = pre_aggregate(df, sum_columns).join(entity_df, entity.key, "left")
        else:
            df = skew_join(df, entity_df, entity.key, "left")
        df = _weight_by_duplicate_count(df, sum_columns).drop(entity.key)
    for name, dim_filter in filters.items():
        df = df.where(dim_filter.holds(col(name)))
    return df.selectExpr(*dimensions, *measures)


def _get_entity_rows(star: Star, model: str) -> DataFrame:
    """Return an entity's rows, using staged orders in place of the order fact when possible.

    An item's order always has line items, so both give the same attributes unless either fact
    table or ``int_order_items`` is materialized.
    """
    is_derived = not any(map(star.is_pinned, (ORDERS, ITEMS, "int_order_items")))
    return star["stg_orders" if model == ORDERS and is_derived else model]


def _prune_month_partitions(
    star: Star, fact: str, grain: str, where: Sequence[Filter]
) -> DataFrame:
    """Read a fact table, pruning month partitions where no day matches the order date filters."""
    month, conditions = col("order_month"), []
    for dim_filter in where:
        dimension = resolve_dimension(fact, dim_filter.dimension, grain)
        entity = ENTITIES[dimension.entity]
        if (
            entity.model == fact
            and entity.dimensions[dimension.name].column == "order_date"
        ):
            days = sequence(month, last_day(month))
            periods = transform(days, lambda day: period_start(day, dimension.grain))
            conditions.append(exists(periods, lambda period: dim_filter.holds(period)))
    if not conditions:
        return star[fact]
    return star.in_months(fact, month.isNull() | reduce(and_, conditions))


def pre_aggregate(df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Sum ``sum_columns`` grouped by all other columns to reduce join input size and key skew."""
    if not sum_columns:
        return df.distinct()
    group_columns = [column for column in df.columns if column not in sum_columns]
    return df.groupBy(*group_columns).agg(
        *(expr(f"sum({name}) AS {name}") for name in sum_columns)
    )


def _weight_by_duplicate_count(df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Multiply sums by the dimension row's duplicate count instead of fanning out fact rows."""
    weighted_columns = {
        name: expr(f"if(copies > 1, {name} * copies, {name})") for name in sum_columns
    }
    return (df.withColumns(weighted_columns) if weighted_columns else df).drop("copies")
