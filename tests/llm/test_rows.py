import re
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from tallyhouse.llm import rows as row_helpers
from tallyhouse.llm.rows import explode_copies, row_key, with_struct_fields, with_offset
from tallyhouse.llm.words import LETTERS_AND_DIGITS, split_words
from tests.support import create_df, collect_sorted


def test_distinct_rows_have_distinct_keys(spark):
    noon = datetime(2024, 5, 1, 12)
    df = create_df(
        spark,
        "a string, b string, at timestamp_ntz",
        ("x", None, noon),
        (None, "x", noon),
        ("x", "", noon),
        ("x", None, noon.replace(microsecond=1)),
        (None, None, None),
    )
    assert df.union(df).select(row_key()).distinct().count() == 5


def test_explode_copies_assigns_contiguous_indices_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(row_helpers, "COPIES_PER_TASK", 4)
    counts = {"none": 0, "one": 1, "full": 4, "more": 5, "many": 23}
    copies_df = explode_copies(
        create_df(spark, "row_key string, copies bigint", *counts.items())
    )
    assert collect_sorted(copies_df) == sorted(
        (key, n) for key in counts for n in range(counts[key])
    )


def test_offsets_accumulate_across_bands_within_each_group(spark):
    df = spark.range(40).selectExpr(
        "id % 2 AS side", "id", "id div 7 AS band", "id % 5 AS size"
    )
    offsets_df = with_offset(df, "size", ["side"], ["id"]).select(
        "side", "id", "offset"
    )
    assert [offset for _, _, offset in collect_sorted(offsets_df)] == [
        offset
        for side in (0, 1)
        for offset in accumulate((n % 5 for n in range(side, 38, 2)), initial=0)
    ]


def test_struct_fields_replace_columns_case_insensitively(spark):
    df = spark.range(1).selectExpr("1 AS KEPT", "2 AS `x.y`")
    result_df = with_struct_fields(df, struct(lit(3).alias("kept")))
    assert result_df.toArrow().to_pylist() == [{"x.y": 2, "kept": 3}]


@given(st.lists(st.text("aZ9 _é\n\x00"), min_size=1))
def test_split_words_tokenizes_each_text_in_batch(texts):
    batch = pa.array(["skipped", *texts]).cast(pa.large_binary())[1:]
    words, offsets = split_words(batch, LETTERS_AND_DIGITS)
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        expected = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        assert words[start:end].to_pylist() == expected
