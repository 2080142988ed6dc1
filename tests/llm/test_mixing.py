import random
from collections import Counter, defaultdict
from math import gcd

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import golden_ratio_stride, mix_sources
from tests.llm.support import (
    records,
    runs_python,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, n bigint"
WEIGHT_SCHEMA = "source string, weight double"
WEIGHTS = {"big": 1.0, "mid": 2.0, "tiny": 3.0, None: 1.0}


def compute_expected_targets(sizes, weights, total, max_epochs):
    """Allocate the total by weight, redistributing any excess over a source's epoch cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        rate = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [s for s in uncapped if rate * weights[s] > max_epochs * sizes[s]]
        if not over_cap:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def assert_meets_targets(usage, weights, volume, max_epochs):
    sizes, sampled = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled[row["source"]] += row["taken"]
    targets = compute_expected_targets(
        sizes, weights, volume * sum(sizes.values()), max_epochs
    )
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled[row["source"]] - row["target"]) < 1
        epochs = sampled[row["source"]] // (row["source_size"] or 1)
        assert (
            epochs * row["size"]
            <= row["taken"]
            <= min(epochs + 1, max_epochs) * row["size"]
        )


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(8)
    sources = rng.choices(list(WEIGHTS), [60, 25, 3, 12], k=600)
    rows = [
        (n, source, rng.choice([0, 3, 40, 700])) for n, source in enumerate(sources)
    ]
    edge_cases = [
        rows[0],
        rows[0],
        (None, "mid", 9),
        (1, "mid", None),
        (2, "big", -4),
        (3, "big", 30_000),
    ]
    return create_df(spark, SIZED_DOCUMENT_SCHEMA, *rows, *edge_cases)


def run_mix(sized, **options):
    weights_df = create_df(sized.sparkSession, WEIGHT_SCHEMA, *WEIGHTS.items())
    options = {"volume": 1.3, "max_epochs": 2, "block_size": 100} | options
    return mix_sources(sized, weights_df, col("n"), **options)


@pytest.fixture(scope="module")
def pieces(sized):
    return records(run_mix(sized).pieces, "slot", "place")


@pytest.mark.parametrize("count", [1, 2, 6, 144, 1000, 30_030, 65_536, 999_983])
def test_golden_ratio_stride_has_full_period_and_low_discrepancy(count):
    stride = golden_ratio_stride(count)
    assert gcd(stride, count) == 1
    in_range = np.arange(count) * stride % count < 0.3 * count
    assert (
        np.abs(in_range.cumsum() - in_range.mean() * np.arange(1, count + 1)).max() < 6
    )


@pytest.mark.parametrize("volume", [0.4, 1.3, 5])
def test_every_source_meets_its_capped_target(sized, volume):
    usage = records(run_mix(sized, volume=volume).usage())
    assert len(usage) == sized.count()
    assert_meets_targets(usage, WEIGHTS, volume, max_epochs=2)


def test_slots_are_contiguous_and_full_except_last_per_source(pieces):
    slot_sizes = Counter()
    block_sizes = defaultdict(list)
    for piece in pieces:
        assert piece["place"] == slot_sizes[piece["slot"]]
        assert (
            0
            <= piece["first_token"]
            < piece["first_token"] + piece["length"]
            <= piece["size"]
        )
        slot_sizes[piece["slot"]] += piece["length"]
    for slot, source in sorted({(piece["slot"], piece["source"]) for piece in pieces}):
        block_sizes[source].append(slot_sizes[slot])
    assert list(slot_sizes) == list(range(sum(map(len, block_sizes.values()))))
    assert {size for sizes in block_sizes.values() for size in sizes[:-1]} == {100}


def test_every_prefix_preserves_source_proportions(pieces):
    slot_sources = np.array(
        list({piece["slot"]: piece["source"] for piece in pieces}.values())
    )
    for source in WEIGHTS:
        mask = slot_sources == source
        assert (
            np.abs(mask.cumsum() - mask.mean() * np.arange(1, len(mask) + 1)).max() < 4
        )


def test_mix_depends_on_seed_but_not_partitioning(sized, pieces):
    assert records(run_mix(sized.repartition(5)).pieces, "slot", "place") == pieces
    assert records(run_mix(sized, seed=1).pieces, "slot", "place") != pieces


def test_whole_documents_preserves_columns_and_excludes_unweighted_sources(spark):
    docs_df = create_df(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        (1, "a", 10),
        (1, "a", 10),
        (2, "a", 0),
        (3, "b", 10),
        (4, "c", 10),
    )
    docs_df = add_conflicting_columns(docs_df, "target", "weight", "slot", "band")
    weights_df = create_df(
        spark, WEIGHT_SCHEMA, ("a", 0.5), ("a", 0.5), ("b", None), ("unseen", 9.0)
    )
    mixed_df = mix_sources(docs_df, weights_df, col("n"), max_epochs=2).whole_documents(
        docs_df
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted(mixed_df) == collect_sorted(docs_df.where("doc_id = 1")) * 2
    assert not runs_python(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, "big", 0), (2, None, None)]])
def test_empty_or_zero_size_input_samples_no_tokens(spark, rows):
    usage = records(run_mix(create_df(spark, SIZED_DOCUMENT_SCHEMA, *rows)).usage())
    assert [row["taken"] for row in usage] == [0] * len(rows)


def test_source_mix_job_assigns_weights_round_robin_without_python_udfs(
    spark, sample_source
):
    rows = read_sample_table(sample_source, "documents")
    sources = sorted({row["source"] for row in rows})
    mixed_df = jobs.source_mix(spark, sample_source)
    usage = records(mixed_df)
    assert not runs_python(mixed_df)
    assert {row["doc_id"]: row["size"] for row in usage} == {
        row["doc_id"]: len(row["text"].encode().split()) for row in rows
    }
    assert_meets_targets(
        usage, {name: (3, 1, 2)[n % 3] for n, name in enumerate(sources)}, 1.5, 2
    )
