"""Document-level feature hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.words import LETTERS_AND_DIGITS, build_byte_table, split_words

FEATURE_BITS = 20
STEM_BYTES = 4

_PUNCTUATION_TABLE = build_byte_table(
    lambda c: c if c.isascii() and not (c.isalnum() or c.isspace()) else None
)


def _char_shape(c: bytes) -> bytes | None:
    if c.isspace():
        return None
    if c.islower() or not c.isascii():
        return b"a"
    return b"A" if c.isupper() else b"9" if c.isdigit() else c


_SHAPE_TABLE = build_byte_table(_char_shape)


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text. Duplicate entries are summed."""

    texts: np.ndarray
    numbers: np.ndarray
    values: np.ndarray


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed features for words, stems, word shapes, punctuation runs and bigram counts.

    Each value is the square root of the feature's count divided by the text's length in words. This
    normalizes for text length and keeps common words from dominating rare ones.
    """
    words, shapes, punctuation = (
        split_words(texts, table)
        for table in (LETTERS_AND_DIGITS, _SHAPE_TABLE, _PUNCTUATION_TABLE)
    )
    word_text_ids = words.text_numbers()
    word_hashes = _hash_words(words.words)
    feature_groups = (
        (word_text_ids, word_hashes),
        (word_text_ids, _hash_words(pc.binary_slice(words.words, 0, STEM_BYTES))),
        (shapes.text_numbers(), _hash_words(shapes.words)),
        (punctuation.text_numbers(), _hash_words(punctuation.words)),
        _bucket_bigram_counts(word_text_ids, word_hashes),
    )
    lengths = np.max(
        [np.diff(split.bounds) for split in (words, shapes, punctuation)], axis=0
    )

    feature_mask = (1 << FEATURE_BITS) - 1
    entries = []
    for group_id, (text_ids, hashes) in enumerate(feature_groups):
        feature_ids = (
            hashes + xxh3_64_intdigest(bytes([group_id])) % feature_mask
        ) & feature_mask
        packed_keys, counts = np.unique(
            text_ids << FEATURE_BITS | feature_ids, return_counts=True
        )
        text_ids = packed_keys >> FEATURE_BITS
        entries.append(
            (text_ids, packed_keys & feature_mask, np.sqrt(counts / lengths[text_ids]))
        )
    return SparseFeatures(*map(np.concatenate, zip(*entries, strict=True)))


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return dictionary_hashes.view(np.int64)[encoded.indices.to_numpy()]


def _bucket_bigram_counts(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram occurrence's text index and the log2 bucket of its count in that text."""
    bigrams = text_ids[1:] << 32 | (hashes[:-1] * 31 + hashes[1:]) & 0xFFFFFFFF
    bigrams, counts = np.unique(
        bigrams[text_ids[1:] == text_ids[:-1]], return_counts=True
    )
    count_buckets = np.minimum(np.log2(counts).astype(np.int64), 4)
    return np.repeat(bigrams >> 32, counts), np.repeat(count_buckets, counts)
