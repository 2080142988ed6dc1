"""Randomly shuffle a dataset of any size into equal-length shards using only built-in functions.

The first pass assigns rows to buckets by a seeded hash. The second applies a Fisher-Yates shuffle
to each bucket and writes it. The concatenated buckets form a uniform permutation of all rows, and
the shards are contiguous, equal-length ranges of it.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.rows import (
    explode_copies,
    pack_rows_with_key,
    bind_once,
    repeat_rows,
    row_key,
    serialize_row,
    with_struct_fields,
)
from tallyhouse.operators.joins import count_duplicates
from tallyhouse.storage.scratch import Scratch

# Per-row memory overhead of sorting and permuting, excluding the row itself.
ROW_OVERHEAD_BYTES = 256


def write_shards(
    rows: DataFrame,
    output_path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the rows in shuffled order, and read them back with ``shard``, ``bucket`` and ``slot``.

    Shard row counts differ by at most one, and slots are consecutive from 0. Parquet files go to
    ``<output_path>/shard=<s>/bucket=<b>/*``; reading a shard's buckets in order yields its slots in
    order. Each bucket uses about ``bucket_bytes`` of memory. The output path must not exist yet.

    The order depends on the row values and the seed, not on partitioning. Any column may be null
    or very long. Duplicate rows are all kept and bucketed independently, which costs an extra
    shuffle. Empty input produces no shard files. Existing ``shard``, ``bucket`` and ``slot``
    columns are replaced.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("there must be at least one shard, and room in a bucket")
    spark = rows.sparkSession
    with Scratch(spark) as scratch:
        row_size = (octet_length(serialize_row()) + ROW_OVERHEAD_BYTES).alias("size")
        key_counts = scratch.save(count_duplicates(rows.select(row_key(), row_size)))
        distinct_count, row_count, total_bytes = key_counts.selectExpr(
            "count(*)", "coalesce(sum(copies), 0)", "coalesce(sum(copies * size), 0)"
        ).first()
        num_buckets = max(num_shards, ceil(total_bytes / bucket_bytes))
        bucket = _assign_random_bucket(num_buckets, seed)
        # Assign buckets to partitions round-robin. Hash partitioning would distribute them unevenly.
        num_partitions = min(
            num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        permutations = _build_bucket_permutations(
            explode_copies(key_counts).withColumn("bucket", bucket),
            num_partitions,
            seed,
        )

        if distinct_count == row_count:
            keyed_df = pack_rows_with_key(rows).withColumn(
                "copy", lit(0).cast("bigint")
            )
        else:
            keyed_df = repeat_rows(rows, key_counts)
        index_in_bucket = (
            row_number().over(Window.partitionBy("bucket").orderBy("row_key", "copy"))
            - 1
        )
        shuffled_df = (
            keyed_df.withColumn("bucket", bucket)
            .repartitionById(num_partitions, "bucket")
            .withColumn("arrival", index_in_bucket)
            .join(permutations.hint("merge"), "bucket")
            .selectExpr("row", "bucket", "offset + places[arrival] AS position")
        )
        sharded_df = with_struct_fields(
            shuffled_df, _shard_and_slot(num_shards, row_count), packed_in="row"
        )
        sorted_df = sharded_df.sortWithinPartitions("shard", "bucket", "slot")
        sorted_df.write.partitionBy("shard", "bucket").parquet(
            output_path, compression="zstd"
        )
    return spark.read.schema(sharded_df.schema).parquet(output_path)


def _assign_random_bucket(num_buckets: int, seed: int) -> Column:
    """Return a bucket id from a seeded hash of ``row_key`` and ``copy``.

    The result is non-nullable, or the join would hash each row a second time for its null check.
    """
    bucket = pmod(xxhash64(lit(seed), "row_key", "copy"), lit(num_buckets))
    return coalesce(bucket.cast("int"), lit(0))


def _build_bucket_permutations(
    bucketed_df: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return each bucket's starting ``offset`` and its row permutation, ``places``."""
    permutation = fisher_yates(col("count"), xxhash64(lit(seed), "bucket"))
    return (
        bucketed_df.groupBy("bucket")
        .count()
        .withColumn(
            "offset", F.sum("count").over(Window.orderBy("bucket")) - col("count")
        )
        .repartitionById(num_partitions, "bucket")
        .select("bucket", "offset", permutation.alias("places"))
    )


def _shard_and_slot(num_shards: int, row_count: int) -> Column:
    shard = f"(position * {num_shards:d}) div {row_count or 1}"
    slot = (
        f"position - (({shard}) * {row_count} + {num_shards - 1:d}) div {num_shards:d}"
    )
    return expr(
        f"named_struct('slot', {slot}, 'shard', int({shard}), 'bucket', bucket)"
    )


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return the final index of each of ``count`` items after a Fisher-Yates shuffle.

    Step i swaps index i with a random index in [0, i]. Spark arrays are immutable, so applying the
    swaps one by one would copy the array each time. They are traced in O(n log n) instead.

    Step i makes two moves: move 2i + 1 puts item i at the random index, and move 2i puts the
    displaced item at index i. An item stays at its index until the next step j that selects that
    index, and then follows move 2j. Pointer jumping finds the last move of each such chain.
    """
    count = count.cast("bigint")
    num_moves = 2 * count

    def get_target_index(move: Column) -> Column:
        step = shiftright(move, 1)
        return when(move % 2 == 0, step).otherwise(pmod(xxhash64(seed, step), step + 1))

    def find_successors(moves_by_target: Column) -> Column:
        def pack_with_successor(entry: Column, i: Column) -> Column:
            move = entry % num_moves
            next_entry = get(moves_by_target, i + 1)
            is_displaced = next_entry - next_entry % num_moves == entry - move
            return move * num_moves + when(
                is_displaced, next_entry % num_moves - 1
            ).otherwise(move)

        return transform(
            sort_array(transform(moves_by_target, pack_with_successor)),
            lambda pair: pair % num_moves,
        )

    def jump_pointers(successors: Column, _: Column) -> Column:
        return transform(successors, lambda move: get(successors, move.cast("int")))

    all_moves = sequence(lit(0), num_moves - 1)
    moves_by_target = sort_array(
        transform(all_moves, lambda move: get_target_index(move) * num_moves + move)
    )
    jump_rounds = sequence(lit(0), F.ceil(log2(count)))
    last_moves = aggregate(
        jump_rounds, bind_once(moves_by_target, find_successors), jump_pointers
    )
    return transform(
        F.filter(last_moves, lambda _, move: move % 2 == 1), get_target_index
    )
