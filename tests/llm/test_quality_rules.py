import random
import re
from collections import Counter

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.quality_rules import COUNT_SIGNALS, Rule, apply_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    generate_prose,
    records,
    runs_python,
    read_sample_table,
    add_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def first_counts(row):
    return [row[name] for name in COUNT_SIGNALS[:5]]


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    alphabet = ["a", "b", "é", "😀", "#", " ", " ", " ", "\n", "\r", " "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 200))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c d",
        generate_prose(rng, 100_000),
        "x" * 1_000_000,
    ]
    results = records(apply_rules(documents(spark, texts)).drop("text"))
    assert list(map(first_counts, results)) == list(map(brute_force, texts))


def test_each_rule_flags_only_its_target_defect(spark):
    clean_text = generate_prose(random.Random(3), 300)
    words = clean_text.split()
    lines = clean_text.split("\n")
    # Each text is deliberately corrupted to violate exactly one rule.
    invalid_texts = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:30] * 3),
        "odd_word_length": " ".join(
            word * 4 if len(word) > 4 else word for word in words
        ),
        "many_symbols": clean_text.replace("ba", "#$"),
        "few_stop_words": " ".join(word + "q" for word in words),
        "shouting": clean_text.upper(),
        "repeated_lines": clean_text.replace("\n", "\nmenu\n"),
        "mostly_bullets": "\n".join(f" • {line}" for line in lines),
        "cut_off_lines": clean_text.replace(".\n", "…\n"),
    }
    results = records(
        apply_rules(documents(spark, [*invalid_texts.values(), None, clean_text]))
    )
    assert [",".join(row["failed_rules"]) for row in results] == [
        *invalid_texts,
        "too_short",
        "",
    ]
    assert [row["kept"] for row in results] == [False] * (len(invalid_texts) + 1) + [
        True
    ]


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    docs_df = documents(spark, ["a", "a b", "a b c", "a b c d"])
    result_df = apply_rules(docs_df, [Rule("length", "n_words", least=2, most=3)])
    assert [row["kept"] for row in records(result_df)] == [False, True, True, False]
    assert all(row["kept"] for row in records(apply_rules(docs_df, [], stop_words=[])))
    with pytest.raises(ValueError, match="no signals named"):
        apply_rules(docs_df, [Rule("typo", "words", least=1)])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        documents(spark, ["a b"]), "words", "lines", "n_words", "kept"
    )
    first, second = records(apply_rules(docs_df.union(docs_df)))
    assert first == second
    assert (first["words"], first["n_words"], first["kept"]) == ("mine", 2, False)
    assert apply_rules(docs_df.limit(0)).count() == 0


def test_filtered_plan_tokenizes_once_without_python_udfs_or_shuffle(
    spark, sample_source
):
    filtered_df = jobs.rule_verdicts(spark, sample_source).where("kept")
    assert not runs_python(filtered_df)
    assert "Exchange" not in physical_plan(filtered_df)
    assert physical_plan(filtered_df).count("[^\\x20\\x09-\\x0D]+, 0)") == 1


def test_rule_verdicts_job_matches_brute_force_and_labels(spark, sample_source):
    results_by_id = {
        row["doc_id"]: row for row in records(jobs.rule_verdicts(spark, sample_source))
    }
    for document in read_sample_table(sample_source, "documents"):
        row, expected = results_by_id[document["doc_id"]], brute_force(document["text"])
        assert first_counts(row) == expected
        assert row["base_failed"] == (expected[0] < 50 or 2 * expected[4] > expected[0])
    label_matches = [
        results_by_id[label["doc_id"]]["kept"] == label["quality"]
        for label in read_sample_table(sample_source, "labels")
        if results_by_id[label["doc_id"]]["n_words"] >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
