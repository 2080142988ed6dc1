"""Tokenise text into words using Spark expressions or vectorised operations on Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_extract_all
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Matches one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 21


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on whitespace. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


class WordBatch(NamedTuple):
    """Flattened words for a batch of texts. Text i maps to ``words[bounds[i]:bounds[i + 1]]``."""

    words: pa.Array
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def build_byte_table(map_byte: Callable[[bytes], bytes | None]) -> bytes:
    """Build a translation table for ``split_words``. Bytes mapped to None become delimiters."""
    return b"".join(map_byte(bytes([code])) or b"\0" for code in range(256))


# Lowercases ASCII letters and preserves digits and non-ASCII bytes.
LETTERS_AND_DIGITS = build_byte_table(
    lambda c: c.lower() if c.isalnum() or not c.isascii() else None
)


def split_words(texts: pa.LargeBinaryArray, byte_table: bytes) -> WordBatch:
    """Tokenise texts with a byte translation table, without creating a Python object per word."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = content[offsets[0] : offsets[-1]].to_pybytes() if content else b""
    translated = np.frombuffer(content.translate(byte_table), np.uint8)
    offsets = offsets - offsets[0]

    is_word_byte = translated != 0
    is_boundary = np.ones(len(translated) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts

    buffers = [
        None,
        pa.py_buffer(np.append(0, lengths.cumsum())),
        pa.py_buffer(translated[is_word_byte]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return WordBatch(words, np.searchsorted(starts, offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into ``num_groups`` lists. The input must be sorted by group ID."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def apply_text_batch_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text_col: str
) -> Column:
    """Apply a vectorised function to a text column in slices of a few megabytes.

    Texts are never split across slices. ``func`` receives UTF-8 bytes, with nulls replaced by
    empty strings, and must return one value per text.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in _iter_slices(texts)]
        )

    return arrow_udf(process_batch, result_type)(col(text_col).cast("string"))


def apply_text_udf(
    func: Callable[[str], object], result_type: str, text_col: str
) -> Column:
    """Apply a scalar function via ``apply_text_batch_udf``. ``func`` returns structs as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        decoded_texts = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array([func(text) for text in decoded_texts], arrow_type)

    return apply_text_batch_udf(process_batch, result_type, text_col)


def _iter_slices(texts: pa.Array) -> Iterator[pa.LargeBinaryArray]:
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    end_offsets = pc.binary_length(texts).to_numpy().cumsum()
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts.slice(start, end - start)
