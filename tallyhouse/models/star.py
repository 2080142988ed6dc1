"""Model lineage and lookup by name."""

import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models import aggregates, dimensions, facts, intermediate, staging
from tallyhouse.models.contracts import validate_contract
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import hint_shuffle_hash, semi_join, allow_skew_split
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import BY_ORDER_MONTH, Warehouse
from tallyhouse.timeline import EXTRACTED_ON, Calendar


@dataclass(frozen=True)
class Model:
    """A model's transformation function and the upstream sources or models passed to it."""

    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]


_GEOGRAPHY_INPUTS = ("stg_nations", "stg_regions")
_CUSTOMER_ORDER_INPUTS = ("stg_customers", "stg_orders")
_OFFER_INPUTS = ("stg_parts", "stg_part_suppliers", "stg_suppliers")

VIEWS = {
    "stg_regions": Model(staging.regions, ("raw_region",)),
    "stg_nations": Model(staging.nations, ("raw_nation",)),
    "stg_customers": Model(staging.customers, ("raw_customer",)),
    "stg_suppliers": Model(staging.suppliers, ("raw_supplier",)),
    "stg_parts": Model(staging.parts, ("raw_part",)),
    "stg_part_suppliers": Model(staging.part_suppliers, ("raw_partsupp",)),
    "stg_orders": Model(staging.orders, ("raw_orders",)),
    "stg_line_items": Model(staging.line_items, ("raw_lineitem",)),
}

TABLES = {
    "int_order_items": Model(
        intermediate.order_items, ("stg_orders", "stg_line_items")
    ),
    "int_customer_flags": Model(intermediate.customer_flags, _CUSTOMER_ORDER_INPUTS),
    "int_customer_tier": Model(intermediate.customer_tiers, _CUSTOMER_ORDER_INPUTS),
    "int_part_suppliers_v1": Model(
        partial(intermediate.offers, version=1), _OFFER_INPUTS
    ),
    "int_part_suppliers_v2": Model(
        partial(intermediate.offers, version=2), _OFFER_INPUTS
    ),
    "dim_customers": Model(
        dimensions.customers,
        (
            "stg_customers",
            *_GEOGRAPHY_INPUTS,
            "int_customer_flags",
            "int_customer_tier",
        ),
    ),
    "dim_suppliers": Model(dimensions.suppliers, ("stg_suppliers", *_GEOGRAPHY_INPUTS)),
    "dim_parts": Model(dimensions.parts, ("stg_parts",)),
    "fct_order_items": Model(
        facts.item_fact, ("int_order_items", "int_part_suppliers_v2")
    ),
    "fct_orders": Model(facts.order_fact, ("stg_orders", "int_order_items")),
    "time_spine_hourly": Model(dimensions.hours, ()),
    "time_spine_daily": Model(dimensions.days, ("time_spine_hourly",)),
    "fct_agg_monthly_gross_revenue": Model(
        aggregates.monthly_gross_revenue, ("fct_order_items",)
    ),
    "fct_agg_returned_orders_by_month": Model(
        aggregates.monthly_returns, ("fct_order_items",)
    ),
    "fct_agg_customer_orders": Model(
        aggregates.customer_orders, ("fct_order_items", "dim_customers")
    ),
    "fct_agg_supplier_orders": Model(
        aggregates.supplier_orders, ("fct_order_items", "dim_suppliers")
    ),
}

MODELS = VIEWS | TABLES

# Deprecated models and their earliest removal dates. Consumers should migrate to a newer version.
DEPRECATED_ON = {"int_part_suppliers_v1": date(2026, 9, 30)}

# Cheaper equivalent plans for the fact tables, used when int_order_items is not materialized.
_LINE_BASED_MODELS = {
    "fct_order_items": Model(
        facts.item_fact_from_lines,
        ("stg_orders", "stg_line_items", "int_part_suppliers_v2"),
    ),
    "fct_orders": Model(facts.order_fact_from_lines, ("stg_orders", "stg_line_items")),
}

# More spans produce fewer, larger files, but each span rereads the shuffled offers.
_MONTH_SPANS = 8


def warn_if_deprecated(name: str) -> None:
    """Emit a ``FutureWarning`` if the requested model is deprecated."""
    if name in DEPRECATED_ON:
        message = (
            f"{name} is deprecated as of {DEPRECATED_ON[name]}; use its latest version"
        )
        warnings.warn(message, FutureWarning, stacklevel=3)


class Star:
    """Look up the star schema's sources and models by name: ``star["fct_orders"]``.

    Each model is a lazy plan over the sources, which Spark prunes to what a query uses, until
    ``pin`` overrides it with materialized data.
    """

    def __init__(self, sources: Sources, as_of: date = EXTRACTED_ON):
        self.sources = sources
        self.spark = sources.spark
        self.calendar = Calendar.around(as_of)
        self._pinned: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        self._by_month: dict[str, Callable[[Column], DataFrame]] = {}
        self._in_spans: dict[str, Callable[[int], list[DataFrame]]] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: str,
        built: str | None = None,
        as_of: date | None = None,
    ) -> "Star":
        """Create a ``Star`` over ``source``, reusing any tables in the warehouse at ``built``.

        The calendar is based on ``as_of``, falling back to the stored calendar, then the extract
        date.
        """
        star = cls(Sources(spark, source), as_of or EXTRACTED_ON)
        if built:
            star.pin_stored(Warehouse(spark, built), TABLES)
            if not star._pinned:
                raise FileNotFoundError(f"no model has been built in {built}")
        if not as_of:
            star.use_stored_calendar()
        return star

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._pinned:
            return self._pinned[name]
        if name not in self._derived:
            self._derived[name] = validate_contract(name, self._derive(name))
        return self._derived[name]

    def pin(self, name: str, df: DataFrame) -> None:
        """Override a model with ``df``, including as an input to models derived later."""
        self._pinned[name] = df
        self._by_month.pop(name, None)

    def unpin(self, name: str) -> None:
        """Remove a model's override so it is derived from its inputs again."""
        self._pinned.pop(name, None)
        self._by_month.pop(name, None)

    def is_pinned(self, name: str) -> bool:
        return name in self._pinned

    def pin_stored(self, warehouse: Warehouse, names: Iterable[str]) -> None:
        """Pin each named model that exists in the warehouse."""
        for name in names:
            table = warehouse.table(name)
            if table.exists():
                state = table.state()
                read = partial(table.read, state=state)
                self.pin(name, validate_contract(name, read()))
                if table.partitioning == BY_ORDER_MONTH:
                    self._by_month[name] = read
                    self._in_spans[name] = partial(table.read_spans, state=state)

    def store(self, name: str, table: Table) -> None:
        """Overwrite a table with all rows of a model.

        For ``fct_order_items``, materialized order items are joined to offers per span of months.
        Each join task then holds only a few months and can write without a second shuffle. The
        surrogate key and amounts are computed last, for both materialized and staged line items.
        """
        if name != "fct_order_items" or self.is_pinned(name):
            table.replace(self[name])
        elif "int_order_items" in self._by_month:
            offers = hint_shuffle_hash(self["int_part_suppliers_v2"])
            spans = self._in_spans["int_order_items"](_MONTH_SPANS)
            items = union_all(
                allow_skew_split(MODELS[name].derive(span, offers)) for span in spans
            )
            table.replace(
                validate_contract(name, items),
                recompute=intermediate.repriced,
                gather=False,
            )
        elif self.is_pinned("int_order_items"):
            table.replace(self[name])
        else:
            orders, lines, offers = (
                self[upstream] for upstream in _LINE_BASED_MODELS[name].inputs
            )
            items = _LINE_BASED_MODELS[name].derive(
                hint_shuffle_hash(orders), lines, hint_shuffle_hash(offers)
            )
            table.replace(
                validate_contract(name, items), recompute=intermediate.repriced
            )

    def use_stored_calendar(self) -> None:
        """Set the calendar to the date range of ``time_spine_daily``, if it is pinned."""
        if self.is_pinned("time_spine_daily"):
            bounds = self["time_spine_daily"].selectExpr(
                "min(date_day)", "max(date_day) + 1"
            )
            self.calendar = Calendar(*bounds.first())

    def in_months(self, name: str, predicate: Column) -> DataFrame:
        """Read a model, pruning ``order_month`` partitions that do not match ``predicate``.

        Models not partitioned by month are returned in full, so callers must still filter rows.
        """
        return self._by_month[name](predicate) if name in self._by_month else self[name]

    def narrow(self, name: str, keys_df: DataFrame, *key_columns: str) -> None:
        """Restrict a model to rows whose ``key_columns`` match ``keys_df``, such as a batch.

        As long as ``keys_df`` is small, the semi join scans the model without a full shuffle.
        """
        self.pin(name, semi_join(self[name], keys_df.select(*key_columns).distinct()))

    @contextmanager
    def computed_once(self, **columns: Sequence[str]) -> Iterator[None]:
        """Materialize and pin the given columns of each model for reuse within a ``with`` block.

        Already pinned models are unchanged. Querying a column that was not materialized fails.
        """

        def materialize(name: str) -> None:
            guards = {
                column: raise_error(f"{name}.{column} was not saved").cast(data_type)
                for column, data_type in self[name].dtypes
                if column not in columns[name]
            }
            self.pin(
                name,
                scratch.save(self[name].select(*columns[name])).withColumns(guards),
            )

        unpinned_names = [name for name in columns if not self.is_pinned(name)]
        with Scratch(self.spark) as scratch:
            run_concurrently(self.spark, materialize, unpinned_names)
            yield
        self._derived.clear()
        for name in unpinned_names:
            self.unpin(name)

    def _derive(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self.sources[name]
        if name == "time_spine_hourly":
            return dimensions.hours(self.spark, self.calendar)
        model = MODELS[name]
        if "int_order_items" not in self._pinned:
            model = _LINE_BASED_MODELS.get(name, model)
        return model.derive(*(self[upstream] for upstream in model.inputs))
