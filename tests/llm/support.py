"""Synthetic data and test helpers for the corpus operators."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "\x00 \x7f",
    "É é    😀 İ ǅ",
]

_SYLLABLES = ["ba", "ker", "lo", "min", "su", "tra", "vel", "no", "pi", "dor"]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    tokens = []
    for _ in range(num_words):
        synthetic = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else synthetic
        )
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(tokens).strip()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", *enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names need escaping or collide with the operators' internal columns."""
    defaults = (
        "row",
        "row_key",
        "copy",
        "copies",
        "count",
        "size",
        "first",
        "offset",
        "a.b `c`",
    )
    return df.select("*", *(lit("mine").alias(name) for name in {*defaults, *names}))


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect all rows as dicts, sorted by ``sort_cols`` (default: ``doc_id``)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def read_sample_table(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()


def write_corpus(corpus_dir: Path, **tables: DataFrame | pa.Table) -> str:
    for name, data in tables.items():
        table = data.toArrow() if isinstance(data, DataFrame) else data
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    return any(node in physical_plan(df) for node in ("Python", "InPandas", "InArrow"))
