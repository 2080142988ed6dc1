import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.wu_manber import WuManber
from tallyhouse.specifications import load_specification
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    records,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


def summary(row):
    hit_positions = [
        pos for span in row["hit_spans"] for pos in range(span["start"], span["end"])
    ]
    return row["n_words"], hit_positions, row["item_ids"]


@settings(deadline=None)
@given(st.integers(0, 999), st.integers(1, 7), st.integers(1, 4), st.integers(0, 900))
def test_matcher_finds_all_occurrences(
    seed, pattern_length, alphabet_size, text_length
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(6, pattern_length)), axis=0)
    symbols = rng.integers(alphabet_size, size=text_length)
    assert sorted(zip(*WuManber(patterns).find(symbols), strict=True)) == [
        (start, pattern_index)
        for start in range(text_length)
        for pattern_index, pattern in enumerate(patterns.tolist())
        if symbols[start : start + pattern_length].tolist() == pattern
    ]


def test_shift_table_skips_nearly_all_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(5000, size=(2000, 10)))
    windows = sliding_window_view(rng.integers(5000, size=100_000), 10)
    assert len(matcher.unskipped(windows)) < 0.01 * len(windows)


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 90])
def test_hits_match_brute_force_in_single_and_multiple_passes(spark, bytes_per_pass):
    rng = random.Random(1)

    def generate_text(num_words):
        words = rng.choices(["ab", "AB", "c", "dé", "DÉ", "4", "e"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n % 9, generate_text(n + 2)) for n in range(10)]
    items += [
        (None, "x"),
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, items[3][1]),
        items[4],
    ]
    texts = [
        *(generate_text(rng.randint(1, 60)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        generate_text(3000),
    ]
    texts += [text for _, text in items]
    result_df = find_contamination(
        documents(spark, texts),
        create_df(spark, ITEM_SCHEMA, *items),
        4,
        bytes_per_pass=bytes_per_pass,
    )
    assert list(map(summary, records(result_df))) == [
        brute_force_matches(text, items, 4) for text in texts
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, ["zero one two", "three four", "One, two - THREE four!"]
    ).coalesce(1)
    result_df = find_contamination(
        docs_df, create_df(spark, ITEM_SCHEMA, (7, "one two three four"))
    )
    assert [row["hit_spans"] for row in records(result_df)] == [
        [],
        [],
        [{"start": 0, "end": 4}],
    ]


def test_finds_match_at_end_of_long_document(spark):
    docs_df = documents(spark, ["a", "filler word " * 400_000 + "the answer is here"])
    result_df = find_contamination(
        docs_df, create_df(spark, ITEM_SCHEMA, (1, "answer is here"))
    )
    assert summary(records(result_df)[1]) == (800_004, [800_001, 800_002, 800_003], [1])


def test_empty_tables(spark):
    docs_df = documents(spark, ["a b"])
    items_df = create_df(spark, ITEM_SCHEMA, (1, "a b"))
    assert find_contamination(docs_df.limit(0), items_df).count() == 0
    assert summary(records(find_contamination(docs_df, items_df.limit(0)))[0]) == (
        2,
        [],
        [],
    )


def test_drop_contaminated_preserves_duplicates_and_columns_without_shuffle(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["a b c", "b a", None]), "hits", "n_words", "hit_spans"
    )
    clean_df = drop_contaminated(
        docs_df.union(docs_df), create_df(spark, ITEM_SCHEMA, (1, "a b"))
    )
    assert collect_sorted(clean_df) == collect_sorted(
        docs_df.union(docs_df).where("doc_id > 0")
    )
    assert "Exchange" not in physical_plan(clean_df)


def test_benchmark_overlap_job_matches_sql_specification(spark, test_data):
    corpus = test_data / "sf0.001"
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(str(corpus / f"{table}.parquet")).create_view(table)
        expected = conn.sql(load_specification("benchmark_overlap")).to_arrow_table()
    assert collect_sorted(jobs.benchmark_overlap(spark, str(corpus))) == collect_sorted(
        expected
    )
    assert any(expected["contaminated"].to_pylist())
