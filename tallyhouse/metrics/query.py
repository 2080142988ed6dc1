"""Query metrics from the star schema.

Each fact table is aggregated separately before the results are combined, which avoids join fan-out
between facts. Ratios and distinct counts are computed at the requested grain.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by

from tallyhouse.functions.dates import GRAINS, period_start
from tallyhouse.metrics.definitions import (
    METRIC_TIME,
    METRICS,
    CumulativeMetric,
    DerivedMetric,
    Measure,
)
from tallyhouse.metrics.slicing import (
    Filter,
    MetricRequestError,
    resolve_dimension,
    pre_aggregate,
    slice_fact,
)
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.rolling import (
    ALL_TIME,
    trailing_distinct_counts,
    trailing_sums,
)

# Maps each measure or cumulative metric a query needs to its intermediate column name.
MetricInputs = dict[Measure | CumulativeMetric, str]


def query_metrics(
    star: Star,
    metrics: Sequence[str],
    group_by: Sequence[str] | Mapping[str, str] = (),
    grain: str = "day",
    where: Sequence[Filter] = (),
) -> DataFrame:
    """Compute the given metrics, with one row per ``group_by`` combination that has data.

    Dimensions use the format ``[entity__]dimension[__grain]``, e.g. ``customer__region`` or
    ``metric_time__month``. ``grain`` is the default for time dimensions, and a bare entity name
    resolves to its key. Pass a mapping to alias the output columns. Nulls form their own group.

    Filters apply before aggregation. For cumulative metrics, however, a ``metric_time`` filter
    selects the output dates without truncating their windows. If ``group_by`` has no time
    dimension, an all-time metric returns its value as of the last selected date.
    """
    if grain not in GRAINS:
        raise MetricRequestError(f"unknown grain {grain}")
    paths = group_by.values() if isinstance(group_by, Mapping) else group_by
    dimensions = {f"_dimension_{index}": path for index, path in enumerate(paths)}
    inputs = _collect_metric_inputs(metrics)

    def get_fact_rows(measures: Mapping[str, Measure]) -> DataFrame:
        return slice_fact(star, measures, dimensions, grain, where)

    results = list(_aggregate_by_fact(inputs, get_fact_rows, list(dimensions)))
    for metric, name in inputs.items():
        if isinstance(metric, CumulativeMetric):
            results.append(
                _compute_cumulative_metric(star, metric, name, dimensions, grain, where)
            )
    return _combine_metric_results(results, list(dimensions), metrics, inputs).toDF(
        *group_by, *metrics
    )


def query_breakdowns(
    star: Star,
    metrics: Sequence[str],
    breakdowns: Mapping[str, str],
    where: Sequence[Filter] = (),
) -> DataFrame:
    """Compute metrics grouped by each dimension separately, scanning each fact table once.

    ``breakdowns`` maps labels to dimensions. Each row has the label in ``breakdown`` and the
    dimension value in ``value``, which is cast to string if the dimension types differ.
    """
    inputs = _collect_metric_inputs(metrics)
    for name in metrics:
        if isinstance(METRICS[name], CumulativeMetric):
            raise MetricRequestError(
                f"{name} is cumulative and needs a request of its own"
            )

    def get_fact_rows(measures: Mapping[str, Measure]) -> DataFrame:
        df = slice_fact(star, measures, breakdowns, "day", where)
        if not any(measure.distinct for measure in measures.values()):
            df = pre_aggregate(df, list(measures))
        if len({dtype for column, dtype in df.dtypes if column in breakdowns}) > 1:
            df = df.selectExpr(
                *measures, *(f"string({name}) AS {name}" for name in breakdowns)
            )
        return df.unpivot(list(measures), list(breakdowns), "breakdown", "value")

    keys = ["breakdown", "value"]
    return _combine_metric_results(
        list(_aggregate_by_fact(inputs, get_fact_rows, keys)), keys, metrics, inputs
    )


def first_of_period(
    daily_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's earliest ``date_day`` as ``value_date``, with the value on that date."""
    first_value = min_by(value_column, "date_day").alias(value_column)
    return daily_df.groupBy(*keys).agg(
        F.min("date_day").alias("value_date"), first_value
    )


def _collect_metric_inputs(metrics: Sequence[str]) -> MetricInputs:
    if not metrics:
        raise MetricRequestError("a request needs at least one metric")
    inputs: MetricInputs = {}
    for name in metrics:
        if name not in METRICS:
            raise MetricRequestError(f"unknown metric {name}")
        metric = METRICS[name]
        for dependency in (
            metric.measures if isinstance(metric, DerivedMetric) else [metric]
        ):
            inputs.setdefault(dependency, f"_measure_{len(inputs)}")
    return inputs


def _aggregate_by_fact(
    inputs: MetricInputs,
    get_fact_rows: Callable[[Mapping[str, Measure]], DataFrame],
    keys: Sequence[str],
) -> Iterator[DataFrame]:
    measures_by_fact: dict[str, dict[str, Measure]] = {}
    for measure, name in inputs.items():
        if isinstance(measure, Measure):
            measures_by_fact.setdefault(measure.fact, {})[name] = measure
    for measures in measures_by_fact.values():
        yield _aggregate_measures(get_fact_rows(measures), measures, keys)


def _aggregate_measures(
    df: DataFrame, measures: Mapping[str, Measure], keys: Sequence[str]
) -> DataFrame:
    def build_aggregate(name: str, measure: Measure) -> Column:
        agg_expr = f"count(DISTINCT {name})" if measure.distinct else f"sum({name})"
        return expr(f"CAST({agg_expr} AS {measure.data_type}) AS {name}")

    return df.groupBy(*keys).agg(
        *(build_aggregate(name, measure) for name, measure in measures.items())
    )


def _compute_cumulative_metric(
    star: Star,
    metric: CumulativeMetric,
    output_column: str,
    dimensions: Mapping[str, str],
    grain: str,
    where: Sequence[Filter],
) -> DataFrame:
    measure = metric.measure

    def is_metric_time(path: str) -> bool:
        return resolve_dimension(measure.fact, path, grain).name == METRIC_TIME

    def truncate_to_grain(path: str) -> Column:
        return period_start(
            col("date_day"), resolve_dimension(measure.fact, path, grain).grain
        )

    time_dims = {
        column: path for column, path in dimensions.items() if is_metric_time(path)
    }
    if not time_dims and metric.window != ALL_TIME:
        raise MetricRequestError(
            f"a metric over a window must be grouped by {METRIC_TIME}"
        )

    partition_dims = {
        column: path for column, path in dimensions.items() if column not in time_dims
    }
    daily_dims = partition_dims | {"date_day": f"{METRIC_TIME}__day"}
    row_filters = [
        dim_filter for dim_filter in where if not is_metric_time(dim_filter.dimension)
    ]
    events_df = slice_fact(star, {"value": measure}, daily_dims, grain, row_filters)
    rolling_agg = trailing_distinct_counts if measure.distinct else trailing_sums
    daily_df = rolling_agg(
        events_df, list(partition_dims), metric.window, star.calendar
    )

    for dim_filter in where:
        if is_metric_time(dim_filter.dimension):
            daily_df = daily_df.where(
                dim_filter.holds(truncate_to_grain(dim_filter.dimension))
            )
    if time_dims:
        daily_df = daily_df.withColumns(
            {column: truncate_to_grain(path) for column, path in time_dims.items()}
        )
        result_df = first_of_period(daily_df, list(dimensions), "amount")
    else:
        result_df = daily_df.groupBy(*dimensions).agg(
            max_by("amount", "date_day").alias("amount")
        )
    return result_df.selectExpr(
        *dimensions, f"CAST(amount AS {measure.data_type}) AS {output_column}"
    )


def _combine_metric_results(
    results: Sequence[DataFrame],
    keys: Sequence[str],
    metrics: Sequence[str],
    inputs: MetricInputs,
) -> DataFrame:
    """Merge results into one row per key. A metric is null for keys missing from its fact table."""
    df = union_all(results)
    if len(results) > 1:
        df = df.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in inputs.values())
        )

    def build_metric_column(
        metric: Measure | CumulativeMetric | DerivedMetric,
    ) -> Column:
        if isinstance(metric, DerivedMetric):
            return metric.formula(*map(build_metric_column, metric.measures))
        return col(inputs[metric])

    return df.select(
        *keys, *(build_metric_column(METRICS[name]).alias(name) for name in metrics)
    )
