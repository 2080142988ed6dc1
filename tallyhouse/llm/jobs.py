"""Jobs that run the corpus operators over a directory of tables with production settings.

``corpus`` is a directory containing these Parquet datasets. Each job reads only those it needs::

    documents.parquet    doc_id, text, source
    benchmark.parquet    item_id, text
    labels.parquet       doc_id, quality (0 or 1), toxic (0 or 1)
    pages.parquet        page_id, url, html
    transcripts.parquet  transcript, openings (role and line; labelled transcripts only)
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    row_number,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.labelers import STRICT_PATTERNS
from tallyhouse.llm.mixing import Mix, mix_sources
from tallyhouse.llm.personal_data import find_personal_data, fit_span_classifier
from tallyhouse.llm.quality_classifier import (
    GradeModel,
    fit_grade_model,
    grade_documents,
)
from tallyhouse.llm.quality_rules import RATIO_SIGNALS, apply_rules
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.simhash import SimHashConfig, group_near_duplicates
from tallyhouse.llm.token_counts import count_tokens, page_sections
from tallyhouse.llm.tokenizer import Vocabulary
from tallyhouse.llm.transcripts import fit_speaker_model, parse_transcripts
from tallyhouse.llm.warc import read_archive, write_archive
from tallyhouse.llm.words import split_on_whitespace
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch

JUNK, TOXIC, CLEAN = 0, 1, 2
NEAR_DEDUP_CONFIG = SimHashConfig(shingle_words=3, max_distance=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
NUM_SHARDS = 8

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's matched words and benchmark items, based on 10-gram overlap."""
    documents, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    annotated = find_contamination(
        documents.select("doc_id", "text"), benchmark, window=10
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return annotated.select(
        "doc_id",
        "n_words",
        expr("aggregate(hit_spans, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_hit"
        ),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's quality signals, failed prose rules and whether it is kept."""
    evaluated = apply_rules(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        *RATIO_SIGNALS,
    )


def section_token_counts(
    spark: SparkSession, corpus: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and by header, body and footer.

    ``vocabulary`` defaults to the BPE ranks file in the ``TOKENIZER_DIR`` directory.
    """
    vocabulary = Vocabulary.read(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    documents = read_table(spark, corpus, "documents").select("doc_id", "text")
    token_counts = count_tokens(
        documents, vocabulary, col("text"), page_sections(col("text"))
    )
    return token_counts.selectExpr(
        "doc_id",
        "n_tokens",
        "section_tokens[0].tokens AS header_tokens",
        "section_tokens[1].tokens AS body_tokens",
        "section_tokens[2].tokens AS footer_tokens",
        "aggregate(section_tokens, 0L, (n, part) -> n + part.crossing_tokens) AS crossing_tokens",
    )


def formatted_chats(spark: SparkSession, corpus: str) -> DataFrame:
    """Train on the labelled transcripts, then parse all transcripts into turns and ChatML."""
    transcripts = read_table(spark, corpus, "transcripts")
    model = fit_speaker_model(transcripts.where("openings IS NOT NULL"))
    return parse_transcripts(transcripts, model).drop("transcript", "openings")


def near_copy_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, corpus, "documents"), NEAR_DEDUP_CONFIG
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def build_training_mix(documents: DataFrame) -> Mix:
    """Build a mix of ``MIX_VOLUME`` times the corpus word count, weighted by ``SOURCE_WEIGHTS``."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(SOURCE_WEIGHTS)[source_idx % len(SOURCE_WEIGHTS)]
    weights = documents.select("source").distinct().withColumn("weight", weight)
    return mix_sources(
        documents,
        weights,
        size(split_on_whitespace(col("text"))),
        MIX_VOLUME,
        MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words each document adds to the training mix, and its source's target."""
    usage = build_training_mix(read_table(spark, corpus, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(
    spark: SparkSession, corpus: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's record metadata."""
    target = target or Scratch(spark).location
    write_archive(read_table(spark, corpus, "pages"), target)
    size_cols = {"payload_bytes": length("payload").cast("bigint")}
    records = Scratch(spark).save(
        read_archive(spark, target).withColumns(size_cols).drop("payload")
    )

    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", "payload_bytes"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = responses.unionByName(
        skew_join(revisits, originals, "refers_to", "left"), True
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
        "file",
    )


def write_training_shards(documents: DataFrame, target: str | None = None) -> DataFrame:
    """Shuffle the documents into ``NUM_SHARDS`` shards of equal length, and read them back."""
    return write_shards(
        documents, target or Scratch(documents.sparkSession).location, NUM_SHARDS
    )


def shard_placements(
    spark: SparkSession, corpus: str, target: str | None = None
) -> DataFrame:
    """Shard the documents, read them back and return each one's position, size and checksum."""
    content = coalesce("text", lit("")).cast("binary")
    return write_training_shards(read_table(spark, corpus, "documents"), target).select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> GradeModel:
    """Train a junk/toxic/clean classifier, ignoring labels that do not determine a grade."""
    grade = (
        when(expr("quality = 0"), JUNK)
        .when(expr("toxic = 1"), TOXIC)
        .when(expr("quality = 1 AND toxic = 0"), CLEAN)
    )
    return fit_grade_model(documents, labels.select("doc_id", grade.alias("grade")))


def quality_grades(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's expected grade, probability of being clean and whether it is kept."""
    documents = read_table(spark, corpus, "documents").select("doc_id", "text")
    model = train_quality_model(documents, read_table(spark, corpus, "labels"))
    return grade_documents(documents, model, min_grade=CLEAN).drop("text")


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged as certain."""
    documents = read_table(spark, corpus, "documents").select("doc_id", "text")
    annotated = find_personal_data(documents, fit_span_classifier(documents))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", entries)

    return annotated.select(
        "doc_id",
        *(
            count_certain_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in STRICT_PATTERNS
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
