"""User-defined SQL checks, usable in reports, quality gates and failure tables like built-in ones.

Each takes the table to validate, a check name in place of a column, and a SQL string::

    Condition("raw_lineitem", "arrives_after_shipping", "l_shipdate <= l_receiptdate")
    FailingRowsQuery("fct_orders", "free_orders", "FROM {fct_orders} WHERE net_item_sales_amount = 0")
    CountQuery("dim_parts", "has_parts", "SELECT int(count(*) = 0) FROM {dim_parts}")
"""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, first

from tallyhouse.quality.checks import Check, RowCheck, TableProvider


@dataclass(frozen=True)
class _CustomCheck(Check):
    sql: str

    @property
    def name(self) -> str:
        return self.label or self.column


@dataclass(frozen=True)
class Condition(_CustomCheck, RowCheck):
    """Check each row against a SQL predicate. A false result fails; a null result passes."""

    kind = "condition"

    def is_suspect(self) -> Column:
        return ~expr(self.sql)


@dataclass(frozen=True)
class FailingRowsQuery(_CustomCheck):
    """A query that returns failing rows. Reference sources and models as ``{table_name}``."""

    kind = "query"

    @property
    def reads(self) -> tuple[str, ...]:
        referenced_tables = (
            name for _, name, _, _ in Formatter().parse(self.sql) if name
        )
        return tuple(dict.fromkeys((self.table, *referenced_tables)))

    def violations(self, tables: TableProvider) -> DataFrame:
        input_dfs = {name: tables[name] for name in self.reads}
        return input_dfs[self.table].sparkSession.sql(self.sql, **input_dfs)


@dataclass(frozen=True)
class CountQuery(FailingRowsQuery):
    """A query whose first value is the failure count. Only 0 passes; null or no rows fails."""

    kind = "count_query"
    failures_per_row = "greatest(try_cast(found AS bigint), 1)"

    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the first column of the first row as ``found``, or no rows if it is 0."""
        first_row_df = super().violations(tables).limit(1)
        return first_row_df.agg(first(first_row_df[0]).alias("found")).where(
            "NOT found <=> 0"
        )
