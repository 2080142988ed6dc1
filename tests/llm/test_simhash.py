import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64

from tallyhouse.llm import jobs
from tallyhouse.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    find_hamming_edges,
    group_correlated_bits,
    build_histograms,
)
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tallyhouse.storage.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted


def plain_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxh64(shingle.encode(), seed=42).intdigest():064b}" for shingle in shingles
    ]
    majority = (
        2 * column.count("1") > len(hashes) for column in zip(*hashes, strict=True)
    )
    return sum(is_set << 63 - position for position, is_set in enumerate(majority))


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_close_pairs(values, distance):
    hamming_distances = np.bitwise_count(
        values[:, None].view(np.uint64) ^ values.view(np.uint64)
    )
    return np.argwhere(np.triu(hamming_distances <= distance, 1))


def generate_clustered_fingerprints(rng, centres, each, most_flips):
    values = np.repeat(rng.integers(-(2**63), 2**63, centres), each)
    for _ in range(most_flips):
        values ^= rng.integers(2, size=len(values)) << rng.integers(
            64, size=len(values)
        )
    return np.unique(values)


def collect_links(spark, values, distance, partitions, crowd):
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values})).coalesce(
        2
    )
    with Scratch(spark) as scratch:
        return collect_sorted(
            find_hamming_edges(fingerprints_df, distance, partitions, crowd, scratch)
        )


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B\tc",
        "a b c d",
        "a a a a b",
        generate_prose(random.Random(7), 70_000),
    ]
    fingerprints_df = documents(spark, texts).select("doc_id", fingerprint("text", 3))
    assert [value % 2**64 for _, value in collect_sorted(fingerprints_df)] == list(
        map(plain_simhash, texts)
    )


def test_single_shingle_fingerprint_equals_its_hash(spark):
    matches_hash = fingerprint("text", 3) == xxhash64(lit("one two É"))
    assert collect_sorted(documents(spark, ["One  TWO\nÉ"]).select(matches_hash)) == [
        (True,)
    ]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, [5, 21, 40, 63]] = bits[:, [0]]
    parts = group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(bit for part in parts for bit in part) == list(range(64))
    assert any({0, 5, 21, 40, 63} <= set(part) for part in parts)


@pytest.mark.parametrize(
    ("partitions", "distance"), [(1, 2), (2, 2), (3, 0), (3, 4), (5, 2)]
)
def test_allocates_minimum_cost_valid_thresholds(partitions, distance):
    costs = (
        np.random.default_rng(1).random((partitions, distance + 2, 20)).cumsum(axis=1)
    )
    choices = product(range(-1, distance + 1), repeat=partitions)
    valid = np.array(
        [choice for choice in choices if sum(choice) == distance - partitions + 1]
    )
    optimal = valid[costs[range(partitions), valid + 1].sum(axis=1).argmin(axis=0)]
    assert (allocate_thresholds(costs).T == optimal).all()


def test_constant_bit_partition_is_not_probed():
    values = np.random.default_rng(2).integers(2**42, size=50_000) << 22
    parts = [range(22), range(22, 43), range(43, 64)]
    thresholds = ProbePlanner(
        parts, build_histograms(values, parts), distance=2
    ).thresholds(values)
    assert (thresholds[0] == -1).all()
    assert (thresholds[1:].sum(axis=0) == 1).all()


@pytest.mark.parametrize(
    ("distance", "partitions", "crowd"),
    [(2, 2, 64), (2, 3, 3), (3, 2, 2), (4, 6, 8), (1, 1, 64)],
)
def test_connected_components_match_brute_force(spark, distance, partitions, crowd):
    values = generate_clustered_fingerprints(
        np.random.default_rng(distance), centres=25, each=30, most_flips=7
    )
    edges = collect_links(spark, values, distance, partitions, crowd)
    pairs = values[find_close_pairs(values, distance)].tolist()
    assert {tuple(sorted(edge)) for edge in edges} <= set(map(tuple, pairs))
    assert find_component_roots(values.tolist(), edges) == find_component_roots(
        values.tolist(), pairs
    )


def test_dense_cluster_is_connected_without_enumerating_all_pairs(spark):
    bit_masks = np.append(1 << np.arange(64), 0)
    values = np.unique(bit_masks[:, None] ^ bit_masks)
    edges = collect_links(spark, values, distance=2, partitions=2, crowd=8)
    assert len(set(find_component_roots(values.tolist(), edges).values())) == 1
    assert len(edges) <= len(bit_masks) * len(values)
    assert len(edges) < len(find_close_pairs(values, 2))


def test_handles_null_ids_duplicate_ids_and_blank_texts(spark):
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 40) for seed in range(3)
    )
    docs_df = create_df(
        spark,
        "doc_id bigint, text string",
        *[
            (5, text_a),
            (5, text_a),
            (None, text_a),
            (5, text_b),
            (3, text_b),
            (None, text_c),
        ],
        *[(8, None), (7, " "), (9, "")],
    )
    docs_df = add_conflicting_columns(docs_df, "fingerprint", "root", "component_id")
    assert collect_sorted(group_near_duplicates(docs_df).drop("fingerprint")) == [
        *[(3, 3), (5, 3), (5, 5), (5, 5)],
        *[(7, 7), (8, 7), (9, 7)],
        *[(None, 5), (None, None)],
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted(deduped_df)] == [
        (3, text_b),
        (5, text_a),
        (7, " "),
        (None, text_c),
    ]


def test_no_documents(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_near_copy_groups_job_matches_brute_force(spark, sample_source):
    rows = sorted(
        read_sample_table(sample_source, "documents"), key=lambda row: row["doc_id"]
    )
    ids = np.array([row["doc_id"] for row in rows])
    fingerprints = [plain_simhash(row["text"]) for row in rows]
    roots = find_component_roots(
        ids, ids[find_close_pairs(np.array(fingerprints, np.uint64), 2)]
    )
    assert records(jobs.near_copy_groups(spark, sample_source)) == [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": roots[doc_id],
        }
        for doc_id, value in zip(ids, fingerprints, strict=True)
    ]


def test_groups_near_duplicates_with_different_fingerprints(spark):
    words = generate_prose(random.Random(17), 3000).split()
    texts = [" ".join(words[step * step :]) for step in range(40)]
    fingerprints = np.array([plain_simhash(text) for text in texts], np.uint64)
    roots = find_component_roots(range(len(texts)), find_close_pairs(fingerprints, 2))
    assert 1 < len(set(roots.values())) < len(set(fingerprints))
    groups_df = group_near_duplicates(documents(spark, texts)).drop("fingerprint")
    assert collect_sorted(groups_df) == sorted(roots.items())
