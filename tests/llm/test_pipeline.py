import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tests.llm.support import (
    generate_prose,
    records,
    read_sample_table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_sorted

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write labelled clean (0-39) and low-quality (40-59) documents, plus a test case per stage."""
    rng = random.Random(16)
    benchmark_text = generate_prose(rng, 20)
    texts = [generate_prose(rng, rng.randint(40, 900)) for _ in range(40)]
    # Deliberately corrupted texts.
    texts += [generate_prose(rng, 80).replace(" ", "$$$ ") for _ in range(20)]
    rows = [(n, text, rng.choice(["a", "b", None])) for n, text in enumerate(texts)]
    rows += [
        (100, generate_prose(rng, 80).replace(" ", "$$$ "), "a"),
        (101, texts[0].replace(" ", "  "), "b"),
        (102, f"{generate_prose(rng, 90)} {benchmark_text}", "a"),
        (103, None, None),
        (104, "", "a"),
        (105, generate_prose(rng, 30_000), "b"),
        (None, generate_prose(rng, 90), "a"),
        rows[1],
    ]
    labels = [(n, int(n < 40), 0) for n in range(60)] + [(103, None, None)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=add_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, *rows), "kept", "fingerprint", "n_words"
        ),
        labels=create_df(spark, "doc_id bigint, quality int, toxic int", *labels),
        benchmark=create_df(spark, "item_id bigint, text string", (1, benchmark_text)),
    )


def test_each_stage_selects_expected_rows_without_modifying_them(
    spark, planted, tmp_path
):
    docs_df = jobs.read_table(spark, planted, "documents")
    input_rows = set(collect_sorted(docs_df))
    stage_counts = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert set(collect_sorted(docs_df)) <= input_rows
        stage_counts.append(
            Counter(row["doc_id"] for row in records(docs_df) if row["text"])
        )

    graded, deduplicated, decontaminated, mixed = stage_counts
    assert graded == Counter([*range(40), 1, 101, 102, 105, None])
    assert graded - deduplicated == Counter([1, 101])
    assert deduplicated - decontaminated == Counter([102])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    sharded_df = corpus_pipeline.shard(spark, docs_df, planted)
    assert collect_sorted(sharded_df.drop("shard", "bucket", "slot")) == collect_sorted(
        docs_df
    )


def test_every_stage_handles_empty_input(spark, planted):
    empty_df = jobs.read_table(spark, planted, "documents").where("doc_id < 0")
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = stage(spark, empty_df, planted)
        assert result_df.columns[: len(empty_df.columns)] == empty_df.columns
        assert result_df.count() == 0


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, sample_source
):
    shards_df = corpus_pipeline.run(spark, sample_source)
    output_ids_df = shards_df.select("doc_id").distinct()
    output_ids = {row["doc_id"] for row in records(output_ids_df)}
    labels = [
        row
        for row in read_sample_table(sample_source, "labels")
        if row["doc_id"] in output_ids
    ]
    groups_df = output_ids_df.join(
        jobs.near_copy_groups(spark, sample_source), "doc_id"
    )
    contaminated_df = jobs.benchmark_overlap(spark, sample_source).where("contaminated")

    assert len(labels) > 200
    assert all(label["quality"] == 1 and label["toxic"] == 0 for label in labels)
    assert groups_df.select("component_id").distinct().count() == len(output_ids)
    assert output_ids_df.join(contaminated_df, "doc_id").isEmpty()
    assert shards_df.select("shard").distinct().count() == jobs.NUM_SHARDS
