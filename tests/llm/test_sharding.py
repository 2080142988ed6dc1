import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, pmod, sequence, transform, xxhash64

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import fisher_yates, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import collect_sorted


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = [
        sum(row["shard"] == shard for row in rows) for shard in range(num_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]


def test_fisher_yates_matches_sequential_swaps(spark):
    count = col("id") * col("id") + 1
    seed = col("id")
    steps = sequence(lit(0), count - 1)
    swaps_col = transform(steps, lambda step: pmod(xxhash64(seed, step), step + 1))
    for swaps, positions in (
        spark.range(40).select(swaps_col, fisher_yates(count, seed)).collect()
    ):
        shuffled = list(range(len(swaps)))
        for step, swap_index in enumerate(swaps):
            shuffled[step], shuffled[swap_index] = shuffled[swap_index], shuffled[step]
        assert [shuffled[position] for position in positions] == list(range(len(swaps)))


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000).groupBy(fisher_yates(lit(4), col("id"))).count().collect()
    )
    assert len(permutation_counts) == 24
    assert all(880 < count < 1120 for _, count in permutation_counts)


def test_shard_files_preserve_shuffled_row_order(spark, tmp_path):
    target = tmp_path / "shards"
    placements = records(
        write_shards(spark.range(1003), str(target), 4, bucket_bytes=20_000), "id"
    )
    assert_balanced_and_contiguous(placements, 4)
    assert len({row["bucket"] for row in placements}) > 10

    def parse_partition_values(path: Path):
        return [int(part.partition("=")[2]) for part in path.parts[-3:-1]]

    files = sorted(
        target.glob("shard=*/bucket=*/*.parquet"), key=parse_partition_values
    )
    stored_ids = [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ]
    assert stored_ids == [
        row["id"] for row in sorted(placements, key=lambda r: (r["shard"], r["slot"]))
    ]
    assert abs(np.corrcoef(stored_ids, range(1003))[0, 1]) < 0.1


def test_order_depends_on_seed_but_not_partitioning(spark, tmp_path):
    def write_and_collect(name, num_partitions, seed):
        df = spark.range(200, numPartitions=num_partitions)
        return collect_sorted(write_shards(df, str(tmp_path / name), 3, seed))

    assert (
        write_and_collect("a", 1, seed=0)
        == write_and_collect("b", 7, seed=0)
        != write_and_collect("c", 7, seed=1)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_and_collect("a", 1, seed=0)


def test_preserves_edge_case_rows_and_spreads_duplicates_across_buckets(
    spark, tmp_path
):
    edge_cases_df = documents(spark, [*EDGE_CASE_TEXTS, "long " * 400_000])
    duplicates_df = spark.range(900).selectExpr(
        "bigint(null) AS doc_id", "'again' AS text"
    )
    docs_df = add_conflicting_columns(
        edge_cases_df.union(duplicates_df), "position", "places", "arrival", "slot"
    )
    sharded_df = write_shards(docs_df, str(tmp_path / "shards"), 8)
    assert collect_sorted(sharded_df.drop("shard", "bucket", "slot")) == collect_sorted(
        docs_df.drop("slot")
    )
    assert_balanced_and_contiguous(records(sharded_df), 8)
    assert max(Counter(row["bucket"] for row in records(sharded_df)).values()) < 160


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    placements = records(
        write_shards(spark.range(count), str(tmp_path / "shards"), 8), "id"
    )
    assert len(placements) == count
    assert_balanced_and_contiguous(placements, 8)


def test_shard_placements_job_round_trips_all_documents(spark, sample_source):
    placements = records(jobs.shard_placements(spark, sample_source))
    input_rows = read_sample_table(sample_source, "documents")
    texts = {row["doc_id"]: row["text"].encode() for row in input_rows}
    assert_balanced_and_contiguous(placements, 8)
    assert [(row["doc_id"], row["size"], row["text_crc32"]) for row in placements] == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
