"""Built-in data quality check types.

Each check targets a table and a column, and passes when ``violations`` returns no rows. Null values
pass, except in ``NotNull``.
"""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit
from pyspark.sql.types import DataType, IntegerType

from tallyhouse.functions.dates import literal
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import skew_join

PASS, WARN, ERROR = "pass", "warn", "error"


class TableProvider(Protocol):
    """Any object that looks up DataFrames by table name, e.g. a ``Star``, ``Sources`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Check(ABC):
    """Base class for checks. ``stored_fields`` selects the columns stored for failing rows."""

    table: str
    column: str
    _: KW_ONLY
    severity: str = ERROR
    label: str | None = None
    store_failures: bool = False
    stored_fields: tuple[str, ...] = ("*",)

    kind: ClassVar[str]
    failures_per_row: ClassVar[str] = "1L"

    @property
    def name(self) -> str:
        return self.label or f"{self.table}_{self.column}_{self.kind}"

    @property
    def reads(self) -> tuple[str, ...]:
        """Names of all tables the check reads."""
        return (self.table,)

    @abstractmethod
    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the rows that fail the check."""

    def failures(self, tables: TableProvider) -> int:
        """Run this check individually and return its failure count."""
        return (
            self.violations(tables)
            .selectExpr(f"sum({self.failures_per_row})")
            .first()[0]
            or 0
        )


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check whose failure count can be derived from the value counts of its column.

    A report can evaluate any number of these with one scan per table and a single aggregation.
    """

    # SQL expression for one value's failure count, given the number of candidate rows with that
    # value (``suspects``) and whether it exists in the parent table (``known``).
    failures_per_value: ClassVar[str]

    def is_suspect(self) -> Column:
        """Return a predicate for candidate rows, i.e. those that can contribute to a failure."""
        return isnotnull(self.column)

    def telling_value(self) -> Column:
        """Return the grouping key for candidate rows."""
        return col(self.column)

    def value_type(self, tables: TableProvider) -> DataType:
        """Return the data type used to compare grouping keys."""
        return tables[self.table].schema[self.column].dataType

    def suspect_values(self, tables: TableProvider) -> DataFrame:
        """Return each distinct candidate value with its row count as ``n_records``."""
        candidates_df = tables[self.table].where(self.is_suspect())
        return candidates_df.groupBy(self.column).agg(count("*").alias("n_records"))


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that values are unique. Each duplicated value counts as one failure."""

    kind = "unique"
    failures_per_value = "int(suspects > 1)"

    def violations(self, tables: TableProvider) -> DataFrame:
        return self.suspect_values(tables).where("n_records > 1")


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that only the listed values occur. Each distinct unexpected value is one failure."""

    values: tuple[object, ...]

    kind = "accepted_values"
    failures_per_value = "1"

    def is_suspect(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def violations(self, tables: TableProvider) -> DataFrame:
        return self.suspect_values(tables)


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Check referential integrity against a parent table. Each orphaned row is one failure."""

    parent: str
    parent_column: str

    kind = "relationships"
    failures_per_value = "if(known, 0, suspects)"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    def value_type(self, tables: TableProvider) -> DataType:
        child_df = tables[self.table].select(self.column)
        return (
            child_df.union(tables[self.parent].select(self.parent_column))
            .schema[0]
            .dataType
        )

    def violations(self, tables: TableProvider) -> DataFrame:
        child_df = tables[self.table].where(self.is_suspect())
        orphans_df = skew_join(
            child_df, self._parent_keys(tables), self.column, "left_anti"
        )
        return orphans_df.selectExpr(*child_df.columns)

    def missing_keys(self, tables: TableProvider) -> DataFrame:
        """Return each orphaned foreign key with its row count as ``n_records``."""
        return self.suspect_values(tables).join(
            self._parent_keys(tables), self.column, "left_anti"
        )

    def _parent_keys(self, tables: TableProvider) -> DataFrame:
        return (
            tables[self.parent]
            .selectExpr(f"{self.parent_column} AS {self.column}")
            .distinct()
        )


@dataclass(frozen=True)
class RowCheck(ValueCheck):
    """A check that evaluates each row independently."""

    failures_per_value = "suspects"

    def telling_value(self) -> Column:
        return lit(0)

    def value_type(self, tables: TableProvider) -> DataType:
        return IntegerType()

    def violations(self, tables: TableProvider) -> DataFrame:
        return tables[self.table].where(self.is_suspect())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    kind = "not_null"

    def is_suspect(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class NonNegative(RowCheck):
    """Check that the column contains no negative values."""

    kind = "non_negative"

    def is_suspect(self) -> Column:
        return col(self.column) < 0


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that values are within inclusive bounds. Either bound may be omitted."""

    min_value: object = None
    max_value: object = None

    @property
    def kind(self) -> str:
        if self.max_value is None:
            return "min_value"
        return "max_value" if self.min_value is None else "between"

    def is_suspect(self) -> Column:
        value = col(self.column)
        return (value < literal(self.min_value)) | (value > literal(self.max_value))


@dataclass(frozen=True)
class AggregatesEqual(Check):
    """Check that each group's ``aggregate`` equals ``other_aggregate`` in another table.

    Both are SQL expressions. ``aggregate`` defaults to the column's sum, and ``other_aggregate`` to
    ``aggregate``. If the other table lacks the ``group_by`` columns, ``other_group_by`` derives
    them. The comparison is null-safe. A group present in only one table also counts as a failure.
    """

    other: str
    group_by: tuple[str, ...] = ()
    aggregate: str | None = None
    other_aggregate: str | None = None
    other_group_by: tuple[str, ...] | None = None

    kind = "aggregates_equal"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table, self.other)

    def compared(self, tables: TableProvider) -> DataFrame:
        """Return ``total``, ``other_total`` and ``status`` for each group.

        ``status`` is ``equal``, ``different`` or ``one_sided``.
        """

        def aggregate_table(
            table: str, group_exprs: tuple[str, ...], agg_expr: str, name: str
        ) -> DataFrame:
            keys = map(Column.alias, map(expr, group_exprs), self.group_by)
            return tables[table].groupBy(*keys).agg(expr(agg_expr).alias(name))

        agg_expr = self.aggregate or f"sum({self.column})"
        other_exprs = (
            self.other_group_by or self.group_by,
            self.other_aggregate or agg_expr,
        )
        totals_df = aggregate_table(self.table, self.group_by, agg_expr, "total")
        status = "if(sides < 2, 'one_sided', if(total <=> other_total, 'equal', 'different'))"
        return (
            union_all(
                [totals_df, aggregate_table(self.other, *other_exprs, "other_total")]
            )
            .groupBy(*self.group_by)
            .agg(
                F.max("total").alias("total"),
                F.max("other_total").alias("other_total"),
                count("*").alias("sides"),
            )
            .selectExpr("* EXCEPT (sides)", f"{status} AS status")
        )

    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the mismatched groups, with ``status`` renamed to ``problem``."""
        mismatched_df = self.compared(tables).where("status != 'equal'")
        return mismatched_df.withColumnRenamed("status", "problem")


@dataclass(frozen=True)
class LatestPeriod(Check):
    """Check that the column is at most ``max_value`` in the latest period, ignoring older ones."""

    period: str
    max_value: float

    kind = "latest_period"

    def violations(self, tables: TableProvider) -> DataFrame:
        df = tables[self.table]
        max_period = df.agg(F.max(self.period)).scalar()
        return df.where(
            (col(self.period) == max_period) & (col(self.column) > self.max_value)
        )
