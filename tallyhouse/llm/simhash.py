"""Group near-duplicate documents by their SimHash fingerprints."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct
from xxhash import xxh64_intdigest

from tallyhouse.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from tallyhouse.llm.rows import repeat_rows, row_key
from tallyhouse.llm.words import apply_text_batch_udf
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for matching texts whose fingerprints are within Hamming distance ``max_distance``.

    ``partitions`` and ``crowd`` affect the cost of the search, never its result. By default,
    fingerprints are split into the fewest ``partitions`` that allow per-partition thresholds of 0
    or 1, which keeps buckets sparse even with billions of documents. Buckets with more than
    ``crowd`` fingerprints are not compared pairwise.
    """

    shingle_words: int = 3
    max_distance: int = 2
    partitions: int | None = None
    crowd: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(
                f"a shingle needs a word, and the distance must be 0 to {FINGERPRINT_BITS - 1}"
            )
        if self.partitions is not None and not 1 <= self.partitions <= FINGERPRINT_BITS:
            raise ValueError(f"there can be 1 to {FINGERPRINT_BITS} partitions")


def group_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig(), text: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its group's minimum id.

    A group is a connected component of near-duplicate documents. Texts are read once and never
    shuffled, and fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0 and are grouped together. Duplicate rows and ids
    are preserved. ``component_id`` ignores null ids and is null only if all ids in the group are.
    """
    grouped_df = _assign_components(documents, config, text)
    component_ids = grouped_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(grouped_df, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig(), text: str = "text"
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``group_near_duplicates``.

    The row with the minimum id is kept, with nulls last. Ties are broken by a hash of the whole row.
    """
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    first_row_key = F.min(sort_key)["row_key"].alias("row_key")
    canonical_keys = (
        _assign_components(documents, config, text, row_key())
        .groupBy("root")
        .agg(first_row_key)
    )
    return repeat_rows(documents, canonical_keys.withColumn("copies", lit(1))).select(
        "row.*"
    )


def fingerprint(text: str, shingle_words: int) -> Column:
    """Compute the SimHash of a text column: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are weighted by
    frequency, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return apply_text_batch_udf(fingerprint_batch, "bigint", text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _assign_components(
    documents: DataFrame, config: SimHashConfig, text: str, *extra_cols: Column
) -> DataFrame:
    """Label each document with ``root``, the minimum fingerprint in its connected component."""
    spark = documents.sparkSession
    result_scratch = Scratch(spark)
    fingerprint_col = fingerprint(text, config.shingle_words).alias("fingerprint")
    fingerprints = result_scratch.save(
        documents.select("doc_id", fingerprint_col, *extra_cols)
    )
    with Scratch(spark) as temp_scratch:
        distinct_df = temp_scratch.save(fingerprints.select("fingerprint").distinct())
        num_partitions = config.partitions or config.max_distance // 2 + 1
        edges = find_hamming_edges(
            distinct_df, config.max_distance, num_partitions, config.crowd, temp_scratch
        )
        roots = result_scratch.save(
            find_connected_components(edges, temp_scratch).toDF("fingerprint", "root")
        )
    joined_df = skew_join(fingerprints, roots, "fingerprint", "left")
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))
