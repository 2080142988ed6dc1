"""Mix sources to target weights, in an order in which every stretch has about those weights.

Each source's documents are shuffled, laid end to end and cut into blocks of equal size. The mix is
a row of slots for such blocks. Slot k belongs to the source in whose share of the unit interval the
k-th golden-ratio point falls, and a source's n-th slot gets its n-th block.

Only built-in functions run in the tasks. Texts are read once and never shuffled.
"""

from dataclasses import dataclass
from math import gcd, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.llm.rows import (
    explode_copies,
    repeat_rows,
    row_key,
    hash_uniform,
    with_offset,
)
from tallyhouse.operators.joins import count_duplicates, skew_join, allow_skew_split
from tallyhouse.storage.scratch import Scratch


@dataclass(frozen=True)
class Mix:
    """A mix. A document is named by the ``row_key`` of its row and its ``copy`` among equal rows.

    ``members`` has each document's ``doc_id``, ``source``, ``size``, ``source_size`` and the
    source's ``target``. ``pieces`` says that a ``slot`` holds, from ``place`` on, ``length`` tokens
    of a document from its ``first_token`` on, in that document's pass ``epoch``.
    """

    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """The members with the number of their tokens that are ``taken``, repeats included."""
        taken = self.pieces.groupBy("row_key", "copy").agg(
            F.sum("length").alias("taken")
        )
        return self.members.join(taken, ["row_key", "copy"], "left").fillna(
            {"taken": 0}
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """The mixed rows, unchanged, each as often as the mix passes over it.

        The one document that a source's target cuts counts if at least half of it is taken.
        """
        passes = self.pieces.groupBy("row_key").agg(
            F.round(F.sum("length") / F.max("size")).cast("bigint").alias("copies")
        )
        counts = Scratch(documents.sparkSession).save(passes)
        return repeat_rows(documents, counts).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_size: int = 2048,
    seed: int = 0,
) -> Mix:
    """Share ``volume`` times all tokens among the sources by weight, and schedule them in blocks.

    ``documents`` has ``doc_id`` and ``source``; ``size`` counts a document's tokens. ``weights``
    has ``source`` and ``weight``. No source gives more than ``max_epochs`` times its size, and what
    it cannot give is shared among the others. Each source meets its target to within one token, and
    all its blocks but the last are full. The same rows and seed give the same mix.

    A null source is a source like any other. One without a positive weight gives nothing, and the
    weights of one that is listed twice add up. A null or negative size counts as 0, and such a
    document is never taken. Repeated rows are separate documents. Ids may be null or repeated.
    """
    if block_size < 1 or volume < 0 or max_epochs < 0:
        raise ValueError(
            "a mix needs a positive block size, and no negative volume or epochs"
        )
    scratch = Scratch(documents.sparkSession)
    size = greatest(size.cast("bigint"), lit(0)).alias("size")
    sized = scratch.save(
        count_duplicates(documents.select(row_key(), "doc_id", "source", size))
    )
    sources = _compute_token_targets(sized, weights, volume, max_epochs)
    sources = scratch.save(_with_blocks(sources, max_epochs, block_size))

    same_source = sized["source"].eqNullSafe(sources["source"])
    members = allow_skew_split(
        explode_copies(sized).join(sources, same_source).drop(sources["source"])
    )
    blocks = _split_into_blocks(_shuffle_per_epoch(members, seed), block_size)
    pieces = blocks.join(_build_schedule(sources), ["source_no", "block"])
    document = ("row_key", "copy", "doc_id", "source", "size")
    return Mix(
        members.select(*document, "source_size", "target"),
        pieces.select("slot", "place", *document, "epoch", "first_token", "length"),
    )


def _compute_token_targets(
    sized: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """One row for each source, with its ``target``.

    Suppose that the sources which run out first do run out, and share the rest by weight. Among
    these suppositions, the one that gives most per unit of weight is where resharing would end.
    """
    totals = sized.groupBy("source").agg(
        F.sum(col("size") * col("copies")).alias("source_size"),
        F.sum("copies").alias("documents"),
    )
    listed = weights.groupBy(col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    most = col("source_size") * float(max_epochs)

    by_running_out = Window.orderBy(try_divide(most, weight).asc_nulls_last(), "source")
    earlier = by_running_out.rowsBetween(Window.unboundedPreceding, 0)
    everything = by_running_out.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rest = (
        F.sum("source_size").over(everything) * float(volume)
        - F.sum(most).over(earlier)
        + most
    )
    open_weight = F.sum(weight).over(everything) - F.sum(weight).over(earlier) + weight
    level = coalesce(F.max("level").over(everything), lit(0.0))
    return (
        totals.join(listed, expr("source <=> listed"), "left")
        .withColumn("level", when(weight > 0, rest / open_weight))
        .select(
            "source",
            "source_size",
            "documents",
            least(most, level * weight).alias("target"),
        )
    )


def _with_blocks(sources: DataFrame, max_epochs: float, block_size: int) -> DataFrame:
    """Add each source's whole ``tokens``, its ``blocks`` and their running sum, ``blocks_end``."""
    in_order = Window.orderBy(asc_nulls_last("source"))
    tokens = least(F.round("target"), floor(col("source_size") * float(max_epochs)))
    return (
        sources.withColumn("tokens", tokens.cast("bigint"))
        .withColumn("blocks", expr(f"(tokens + {block_size - 1:d}) div {block_size:d}"))
        .withColumn("source_no", row_number().over(in_order))
        .withColumn("blocks_end", F.sum("blocks").over(in_order))
    )


def _shuffle_per_epoch(members: DataFrame, seed: int) -> DataFrame:
    """Each document's ``offset`` in its source's tokens, for each epoch, newly shuffled."""
    epochs = sequence(lit(0), expr("(tokens - 1) div source_size"))
    bands = ceil(sqrt("documents"))
    drawn = (
        members.where("size > 0 AND tokens > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", hash_uniform(lit(seed), "epoch", "row_key", "copy"))
        .withColumn("band", col("epoch") * bands + floor(col("draw") * bands))
    )
    placed = with_offset(drawn, "size", ["source_no"], ["draw", "row_key", "copy"])
    return placed.where("offset < tokens")


def _split_into_blocks(placed: DataFrame, block_size: int) -> DataFrame:
    """The pieces of the documents between the edges of blocks, up to each source's target."""
    blocks = expr(f"sequence(offset div {block_size:d}, (stop - 1) div {block_size:d})")
    edge = col("block") * block_size
    start = greatest("offset", edge)
    return (
        placed.withColumn("stop", least(col("offset") + col("size"), "tokens"))
        .withColumn("block", explode(blocks))
        .withColumn("place", start - edge)
        .withColumn("first_token", start - col("offset"))
        .withColumn("length", least("stop", edge + block_size) - start)
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """For each ``slot``, its ``source_no`` and its rank among that source's slots, as ``block``."""
    count = sources.agg(F.sum("blocks")).first()[0] or 0
    width = isqrt(count) + 1
    points = sources.sparkSession.range(count).selectExpr(
        "id AS slot",
        f"CAST(CAST(id AS decimal(19)) * {golden_ratio_stride(count)} % {count or 1} AS bigint) AS point",
    )
    # A point finds its share through the cell of a grid, which makes the lookup an equi-join.
    cells = expr(
        f"sequence((blocks_end - blocks) div {width}, (blocks_end - 1) div {width})"
    )
    shares = sources.where("blocks > 0").withColumn("cell", explode(cells))
    slots = (
        skew_join(points.withColumn("cell", expr(f"point div {width}")), shares, "cell")
        .where("point >= blocks_end - blocks AND point < blocks_end")
        .selectExpr("slot", "source_no", f"slot div {width} AS band", "1L AS one")
    )
    ranked = with_offset(slots, "one", ["source_no"], ["slot"])
    return ranked.selectExpr("slot", "source_no", "offset AS block")


def golden_ratio_stride(count: int) -> int:
    """A step of about ``count`` over the golden ratio that visits each of ``count`` points once.

    Rounding the golden-ratio sequence in this way gives every source exactly its number of slots.
    Among the nearest steps, the one with the smallest continued fraction spreads them most evenly.
    """

    def roughness(step: int) -> int:
        total, whole = 0, count
        while step:
            total, whole, step = total + whole // step, step, whole % step
        return total

    golden = (isqrt(5 * count * count) - count) // 2
    near = sorted(
        range(max(1, golden - 100), golden + 101), key=lambda step: abs(step - golden)
    )
    return min([step for step in near if gcd(step, count) == 1][:8], key=roughness)
