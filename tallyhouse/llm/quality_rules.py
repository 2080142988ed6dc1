"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.rows import bind_once, with_struct_fields
from tallyhouse.llm.words import WORD_PATTERN, split_on_whitespace


class Rule(NamedTuple):
    """A text passes if its ``signal``, a count or a ratio, is within the inclusive bounds."""

    name: str
    signal: str
    least: float | None = None
    most: float | None = None


COUNT_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Each ratio's numerator and denominator.
RATIO_SIGNALS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# Most thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
PROSE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repetitive", "repeat_word_ratio", most=0.5),
    Rule("odd_word_length", "mean_word_length", least=3, most=10),
    Rule("many_symbols", "symbol_ratio", most=0.1),
    Rule("few_stop_words", "stop_word_ratio", least=0.02),
    Rule("shouting", "capital_ratio", most=0.4),
    Rule("repeated_lines", "dup_line_ratio", most=0.3),
    Rule("mostly_bullets", "bullet_line_ratio", most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)

# The most frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the ``COUNT_SIGNALS`` and ``RATIO_SIGNALS`` columns, ``failed_rules`` and ``kept``.

    Words are split on ASCII whitespace and measured in code points. Blank lines are not counted.
    A duplicate line equals an earlier one. A repeat word belongs to a trigram that occurs more than
    once in the text. ``failed_rules`` lists rule names. No shuffle or Python UDF is needed.

    Null text is treated as empty. A ratio with a zero denominator is null and fails no rule, so by
    default an empty text fails only ``too_short``. Thresholds are inclusive, and each row is
    evaluated independently.
    """
    unknown_signals = {rule.signal for rule in rules} - {*COUNT_SIGNALS, *RATIO_SIGNALS}
    if unknown_signals:
        raise ValueError(f"there are no signals named {sorted(unknown_signals)}")
    content = coalesce(col(text).cast("string"), lit(""))
    lines = F.filter(split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(split_on_whitespace(content).alias("words"), lines.alias("lines"))
    counts = bind_once(
        parts,
        lambda bound: _compute_counts(
            content, bound["words"], bound["lines"], stop_words
        ),
    )
    return with_struct_fields(
        documents, bind_once(counts, lambda bound: _evaluate_rules(bound, rules))
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_stop_words": size(
            F.filter(words, lambda w: lower(w).isin(sorted(stop_words)))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*+\z"),
    }
    return struct(*(counts[name].cast("bigint").alias(name) for name in COUNT_SIGNALS))


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_trigram(first_word: Column, start: Column) -> Column:
        trigram = concat_ws(" ", first_word, words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("start"))

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_trigram = get(trigrams, i - 1)["run"]
            next_trigram = get(trigrams, i + 1)["run"]
            return (entry["run"] == prev_trigram) | (entry["run"] == next_trigram)

        return F.filter(trigrams, is_duplicate)["start"]

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram
    )
    starts = bind_once(sort_array(trigrams), find_duplicate_starts)
    word_indices = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(word_indices))


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    signals = {name: counts[name] for name in COUNT_SIGNALS}
    signals |= {
        name: try_divide(counts[a], counts[b]) for name, (a, b) in RATIO_SIGNALS.items()
    }

    def get_name_if_failed(rule: Rule) -> Column:
        signal = signals[rule.signal]
        return when((signal < lit(rule.least)) | (signal > lit(rule.most)), rule.name)

    failed_rules = array_compact(
        array(*map(get_name_if_failed, rules)).cast("array<string>")
    )
    columns = signals | {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    return struct(*(column.alias(name) for name, column in columns.items()))
