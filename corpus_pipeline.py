"""From raw documents to packed training sequences.

Each stage reads what its predecessor has written: poor documents go, later
copies of repeated passages are cut out, one document of each near-duplicate
group stays, sources are mixed to their target weights, and the texts are
packed into sequences of fixed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm import jobs, line_dedup, mixing, packing, quality, simhash
from lodgeflow.llm.common import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects; it learns from the labels in ``sf_dir``."""
    return quality.keep_good_documents(docs, jobs.table(spark, sf_dir, "labels"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated runs of lines out of the texts."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; texts of favoured sources come twice."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give every piece its place in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeats),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is stored under ``spark.checkpoint.dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
