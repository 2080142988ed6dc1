"""Detect benchmark contamination by n-gram overlap, so it can be excluded from training data."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.rows import bind_once, with_struct_fields, with_offset
from tallyhouse.llm.words import (
    LETTERS_AND_DIGITS,
    group_into_lists,
    apply_text_batch_udf,
    concat_ranges,
    split_words,
)
from tallyhouse.llm.wu_manber import WuManber
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, the ``hit_spans`` that overlap the benchmark, and the matched ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters; matching ignores ASCII case. The patterns are each item's n-grams of
    ``window`` words, or the whole item if it is shorter. Spans use zero-based word positions with
    an exclusive ``end``, and adjacent or overlapping matches are merged. ``item_ids`` are distinct
    and sorted.

    A benchmark of up to ``bytes_per_pass`` is serialised with the tasks, so the documents are
    scanned once without a shuffle. A larger one is split into chunks of that size, one scan each.

    Null or empty documents have no words or hits, and null or empty items match nothing. An item
    with a null id produces hits but is omitted from ``item_ids``. Rows are evaluated independently,
    so duplicate rows get the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    *other_chunks, last_chunk = _parts(benchmark, bytes_per_pass)
    hits = _match_benchmark_items(last_chunk, window, text_col)
    annotated = documents.select(struct("*").alias("row"), hits.alias("hits"))
    if other_chunks:
        annotated = _accumulate_hits(
            annotated, documents, other_chunks, window, text_col
        )
    summary = struct(
        "hits.n_words",
        bind_once(col("hits.words"), _positions_to_spans).alias("hit_spans"),
        sort_array("hits.item_ids").alias("item_ids"),
    )
    return with_struct_fields(annotated, summary, packed_in="row")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text"
) -> DataFrame:
    """Return the documents with no ``find_contamination`` hits, with their columns unchanged."""
    packed = documents.select(
        struct("*").alias("document"), col(text_col).alias("text")
    )
    annotated = find_contamination(packed, benchmark, window)
    return annotated.where(size("hit_spans") == 0).select("document.*")


class _BenchmarkIndex:
    """Index of benchmark n-grams encoded as word ids, with one matcher per n-gram length."""

    def __init__(self, items: pa.Table, window: int):
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()

        texts = items["text"].cast(pa.large_binary()).combine_chunks()
        words, bounds = split_words(texts, LETTERS_AND_DIGITS)
        self._vocabulary = words.unique()
        word_ids = self._symbols(words)
        word_counts = np.diff(bounds)

        self._matchers = []
        ngram_lengths = np.minimum(word_counts, window)
        for length in np.unique(ngram_lengths[ngram_lengths > 0]):
            mask = ngram_lengths == length
            ngram_counts = word_counts[mask] - length + 1
            ngrams = sliding_window_view(word_ids, length)[
                concat_ranges(bounds[:-1][mask], ngram_counts)
            ]
            patterns, pattern_idx = np.unique(ngrams, axis=0, return_inverse=True)
            item_idx = np.repeat(item_codes[mask], ngram_counts)
            pattern_idx, item_idx = _distinct_pairs(
                pattern_idx.ravel()[item_idx >= 0], item_idx[item_idx >= 0]
            )
            self._matchers.append(
                (
                    WuManber(patterns),
                    group_into_lists(item_idx, pattern_idx, len(patterns)),
                )
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched item ids."""
        tokenized = split_words(texts, LETTERS_AND_DIGITS)
        word_ids = self._symbols(tokenized.words)
        text_idx = tokenized.text_numbers()
        is_hit = np.zeros(len(word_ids), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, items_by_pattern in self._matchers:
            starts, pattern_idx = matcher.find(word_ids)
            in_same_text = text_idx[starts] == text_idx[starts + matcher.length - 1]
            starts = starts[in_same_text]
            pattern_idx = pattern_idx[in_same_text]
            is_hit[starts[:, None] + np.arange(matcher.length)] = True
            hit_texts, pattern_idx = _distinct_pairs(text_idx[starts], pattern_idx)
            items = items_by_pattern.take(pattern_idx)
            text_item_pairs.append(
                [np.repeat(hit_texts, items.value_lengths()), items.flatten()]
            )

        hit_idx = np.flatnonzero(is_hit)
        hit_texts, items = _distinct_pairs(*np.concatenate(text_item_pairs, axis=1))
        fields = {
            "n_words": np.diff(tokenized.bounds),
            "words": group_into_lists(
                hit_idx - tokenized.bounds[text_idx[hit_idx]],
                text_idx[hit_idx],
                len(texts),
            ),
            "item_ids": group_into_lists(
                self._item_ids.take(items), hit_texts, len(texts)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _symbols(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _parts(benchmark: DataFrame, chunk_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into chunks, each exceeding ``chunk_bytes`` by less than one item."""
    items = benchmark.selectExpr("item_id", "CAST(text AS string) AS text").where(
        "text != ''"
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items
        return
    bucket = pmod(xxhash64("item_id", "text"), lit(ceil(total_bytes / chunk_bytes)))
    bucketed = items.distinct().withColumns({"size": item_bytes, "band": bucket})
    items_with_offset = Scratch(benchmark.sparkSession).save(
        with_offset(bucketed, "size", [], items.columns)
    )
    for start in range(
        0, items_with_offset.agg(F.max("offset")).first()[0] + 1, chunk_bytes
    ):
        yield items_with_offset.where(
            col("offset").between(start, start + chunk_bytes - 1)
        ).select(items.columns)


def _match_benchmark_items(items: DataFrame, window: int, text_col: str) -> Column:
    id_type = items.schema["item_id"].dataType.simpleString()
    result_type = f"n_words bigint, words array<bigint>, item_ids array<{id_type}>"
    return apply_text_batch_udf(
        _BenchmarkIndex(items.toArrow(), window).search, result_type, text_col
    )


def _accumulate_hits(
    annotated: DataFrame,
    documents: DataFrame,
    chunks: list[DataFrame],
    window: int,
    text_col: str,
) -> DataFrame:
    """Scan once per benchmark chunk, persist only the hits, and merge them into ``annotated``."""
    scratch = Scratch(documents.sparkSession)

    def find_chunk_hits(chunk: DataFrame) -> DataFrame:
        hits = inline(array(_match_benchmark_items(chunk, window, text_col)))
        scanned = documents.select(sha2(text_col, 256).alias("digest"), hits)
        return scratch.save(scanned.where("size(words) > 0").dropDuplicates(["digest"]))

    array_cols = ("words", "item_ids")
    aggregations = (
        array_distinct(flatten(collect_list(name))).alias(name) for name in array_cols
    )
    chunk_hits = (
        union_all(map(find_chunk_hits, chunks)).groupBy("digest").agg(*aggregations)
    )
    merged_cols = (
        sort_array(array_union(f"hits.{name}", coalesce(name, array()))).alias(name)
        for name in array_cols
    )
    annotated = annotated.withColumn("digest", sha2(col("row")[text_col], 256))
    joined = skew_join(annotated, chunk_hits, "digest", "left")
    return joined.select("row", struct("hits.n_words", *merged_cols).alias("hits"))


def _positions_to_spans(places: Column) -> Column:
    """Collapse consecutive positions in a sorted array into ``[start, end)`` spans."""
    run_starts = F.filter(
        places, lambda pos, i: ~get(places, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(places, lambda pos, i: ~get(places, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
