"""Preprocess raw documents into shards of training blocks.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, whatever their names. Handling of nulls, long texts and
duplicate rows is defined by each stage's operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.llm.corpus import read_corpus, tokenizer_file
from rotorlake.llm.decontamination import Benchmark
from rotorlake.llm.jaccard_join import JaccardJoin
from rotorlake.llm.language_id import (
    VOCABULARY,
    fit_language_model,
    filter_by_language_score,
)
from rotorlake.llm.mixing import mix_sources
from rotorlake.llm.pii import redact_personal_data
from rotorlake.llm.storage import store
from rotorlake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or have no language probability above 0.5."""
    return filter_by_language_score(
        docs, fit_language_model(docs, tokenizer_file(VOCABULARY))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping each group's lowest id."""
    return JaccardJoin(words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return Benchmark(read_corpus(spark, sf_dir, "benchmark")).decontaminate(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with weights 5, 2, 1 into 1,024-word blocks totalling 150% of the corpus."""
    return mix_sources(docs).blocks()


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the blocks partitioned by shard and sorted by slot."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training blocks."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    shards = run(build_session(), options.data).repartition("shard")
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        options.output
    )


if __name__ == "__main__":
    main()
