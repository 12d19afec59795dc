"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory, from
which it reads any training or reference data. All stages but the last are filters that return a
subset of their input rows with the schema and values unchanged. Every stage handles null fields,
empty and very long texts, duplicate rows and empty input.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, language, packing, quality, simhash
from starmart.llm.corpus import read_table
from starmart.llm.queries import fit_language_model, fit_quality_model
from starmart.llm.tokens import Vocabulary
from starmart.scratch import materialize
from starmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the byte-level quality model on the corpus labels and keep documents scoring >= 0.7."""
    return quality.filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus languages. Drop those with no letters."""
    return language.filter_by_language(docs, fit_language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates with SimHash, keeping the lowest-id row in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even if its numbers or names differ."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences. Return one row per document chunk."""
    return packing.pack_documents(docs, Vocabulary.from_file())


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the placed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
