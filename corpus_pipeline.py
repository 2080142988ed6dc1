"""Convert raw documents into shuffled training shards in five stages.

Each stage takes the session, the previous stage's output, and the directory containing the other
corpus tables. All but the last return input rows unmodified, regardless of schema. See each
operator for how it handles null or empty text, null IDs, duplicate rows and empty tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.quality_classifier import drop_low_grades
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import Scratch


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely junk or toxic than clean. Keep all if none are labelled."""
    model = jobs.train_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return drop_low_grades(docs, model, min_grade=jobs.CLEAN)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, jobs.NEAR_DEDUP_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Texts with no words are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice based on source weight. Texts with no words are dropped."""
    return jobs.build_training_mix(docs).whole_documents(docs)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to Parquet shards and read them back with positions."""
    return jobs.write_training_shards(docs, target)


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the written shards.

    Intermediate results are checkpointed to the shared directory, so losing an executor only reruns
    the current stage. Shards are written to ``target``, or to the shared directory by default.
    """
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, target)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the shards")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.target)
