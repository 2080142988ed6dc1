"""Profile the completeness of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import union_all
from tallyhouse.sources.reader import Sources
from tallyhouse.sources.schemas import RAW_SCHEMAS


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count and null count, using a single scan."""
    non_null_exprs = ", ".join(f"'{column}', count({column})" for column in df.columns)
    return (
        df.selectExpr("count(*) AS row_count", f"map({non_null_exprs}) AS filled")
        .selectExpr("row_count", "explode(filled) AS (column_name, filled)")
        .selectExpr("column_name", "row_count", "row_count - filled AS null_count")
    )


def profile_source_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Read every raw table with its declared schema and count the nulls in each column."""
    sources = Sources(spark, source)
    return union_all(
        count_nulls(sources[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name in RAW_SCHEMAS
    )
