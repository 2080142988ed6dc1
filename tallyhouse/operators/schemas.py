"""Compare the columns that a table has with the ones it should have.

A schema is written as a mapping from column names to SQL types, as ``dict(frame.dtypes)`` gives it.
"""

from collections.abc import Mapping


class SchemaError(ValueError):
    """A table's columns are not the declared ones. ``problems`` describes each that differs."""

    def __init__(self, table: str, problems: Mapping[str, str]):
        details = "; ".join(
            f"column {column} {problem}" for column, problem in problems.items()
        )
        super().__init__(f"{table}: {details}")
        self.table = table
        self.problems = dict(problems)


def to_ddl(schema: Mapping[str, str]) -> str:
    """The schema in the form that readers accept."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in schema.items())


def require_schema(
    table: str, expected: Mapping[str, str], found: Mapping[str, str]
) -> None:
    """Raise ``SchemaError`` naming every missing, extra or retyped column. Order is free."""
    problems = {column: "is not expected" for column in found if column not in expected}
    for column, data_type in expected.items():
        if column not in found:
            problems[column] = "is missing"
        elif found[column] != data_type:
            problems[column] = f"is {found[column]} instead of {data_type}"
    if problems:
        raise SchemaError(table, problems)
