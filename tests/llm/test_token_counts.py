import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.token_counts import (
    count_section_tokens,
    count_tokens,
    concat_fields_with_sections,
    page_sections,
)
from tallyhouse.llm.tokenizer import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ranks(vocabularies) -> Vocabulary:
    return Vocabulary.read(vocabularies / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_count(vocabularies):
    """Return a reference token counter that uses the same vocabulary with another library."""
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


BOUND_STRATEGY = st.none() | st.integers(-2, 32)


@given(
    st.sets(st.integers(1, 30), max_size=12),
    st.lists(st.tuples(BOUND_STRATEGY, BOUND_STRATEGY), max_size=5),
    st.sampled_from(["first", "last", "most"]),
)
def test_token_attribution_matches_per_character_reference(token_ends, bounds, rule):
    offsets = [0, *sorted(token_ends)]
    section_ranges = [range(0) if None in pair else range(*pair) for pair in bounds]
    char_labels = [
        next((str(n) for n, chars in enumerate(section_ranges) if char in chars), None)
        for char in range(offsets[-1])
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in zip(offsets, offsets[1:], strict=False):
        labels = char_labels[start:end]
        label = {
            "first": labels[0],
            "last": labels[-1],
            "most": max(labels, key=labels.count),
        }[rule]
        token_counts[label] += 1
        crossing_counts[label] += len(set(labels)) > 1

    sections = [
        {"name": str(n), "start": a, "end": b} for n, (a, b) in enumerate(bounds)
    ]
    names = [section["name"] for section in sections] + [None] * (None in char_labels)
    spans = np.array(offsets[:-1], int), np.array(offsets[1:], int)
    assert count_section_tokens(spans, offsets[-1], sections, rule) == [
        (name, char_labels.count(name), token_counts[name], crossing_counts[name])
        for name in names
    ]


@pytest.mark.parametrize(
    ("rule", "tokens"), [("first", [2, 1]), ("last", [1, 2]), ("most", [1, 2])]
)
def test_token_spanning_two_fields_is_counted_once(spark, ranks, rule, tokens):
    df = create_df(
        spark, "title string, body string", ("the inter", "national airport")
    )
    text, sections = concat_fields_with_sections(
        {name: col(name) for name in df.columns}, separator=""
    )
    (row,) = count_tokens(df, ranks, text, sections, rule).collect()
    assert [section.tokens for section in row.section_tokens] == tokens
    assert sum(section.crossing_tokens for section in row.section_tokens) == 1


def test_separators_and_null_sections_yield_unattributed_tokens(spark, ranks):
    df = create_df(spark, "a string, b string, c string", ("one", None, "two"))
    text, sections = concat_fields_with_sections(
        {name: col(name) for name in df.columns}, separator=" ."
    )
    (row,) = count_tokens(df, ranks, text, sections).collect()
    assert [section[:3] for section in row.section_tokens] == [
        ("a", 3, 1),
        ("b", 0, 0),
        ("c", 3, 1),
        (None, 4, 2),
    ]
    (row,) = count_tokens(df, ranks, text, when(isnull("a"), sections)).collect()
    assert row.section_tokens == [(None, 10, 4, 0)]


def test_spans_use_character_offsets_not_byte_offsets(ranks):
    starts, ends = ranks.span_encoder()("é😀 cat")
    assert list(zip(starts, ends, strict=True)) == [(0, 1), (1, 2), (1, 2), (2, 6)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_section_counts_sum_to_full_text_count(spark, vocabularies, plain_count, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b\n\n\nc\nd",
        generate_prose(random.Random(4), 30_000),
    ]
    texts += ["a" * 300_000, "x" + " " * 1_100_000 + "y"]
    df = add_conflicting_columns(documents(spark, texts), "n_tokens", "section")
    vocabulary = Vocabulary.read(vocabularies / name)
    text = col("text")
    counts_df = count_tokens(
        df.union(df.limit(1)), vocabulary, text, page_sections(text)
    )
    actual = records(counts_df.drop("text"))
    assert [row["n_tokens"] for row in actual] == list(
        map(plain_count, [texts[0], *texts])
    )
    assert {len(row["section_tokens"]) for row in actual} == {3}
    assert count_tokens(df.limit(0), vocabulary, text, page_sections(text)).count() == 0


def test_sentencepiece_spans_align_to_characters_and_counts_match(spark, vocabularies):
    path = vocabularies / "piece_bpe_32k.model"
    vocabulary = Vocabulary.read(path)
    text = col("text")
    starts, ends = vocabulary.span_encoder()("é𐍈 cat")
    assert list(zip(starts, ends, strict=True)) == [(0, 1), *[(1, 2)] * 4, (2, 6)]

    texts = [
        *EDGE_CASE_TEXTS,
        "a </s> b\n𐍈\nc",
        generate_prose(random.Random(4), 30_000),
    ]
    counts_df = count_tokens(
        documents(spark, texts), vocabulary, text, page_sections(text)
    )
    token_ids = SentencePieceProcessor(model_file=str(path)).encode(
        [doc or "" for doc in texts]
    )
    assert [row["n_tokens"] for row in records(counts_df)] == list(map(len, token_ids))


def test_job_counts_tokens_for_every_document(spark, test_data, plain_count):
    corpus = str(test_data / "sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(corpus, "documents")
    }
    actual = records(jobs.section_token_counts(spark, corpus))
    assert len(actual) == len(texts)
    for row in actual:
        section_total = row["header_tokens"] + row["body_tokens"] + row["footer_tokens"]
        assert section_total == row["n_tokens"] == plain_count(texts[row["doc_id"]])
