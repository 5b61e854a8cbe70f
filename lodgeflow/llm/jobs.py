"""The corpus operators over a folder of tables; each job takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.llm import fingerprints, html_text, line_dedup, mixing, neighbours, packing, quality, shingle_join, simhash, substring_dedup, vector_codes, warc
from lodgeflow.session import join_path, scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the lower-casing word tokenizer in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document beside an edited copy and its successor, to see what the fingerprints tell apart."""
    return fingerprints.edit_robustness(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_report(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives under ``spark.checkpoint.dir`` and describe the captures read back from them."""
    return warc.archive_round_trip(table(spark, root, "pages"), scratch_path(spark, "warc"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, root, "documents")).drop("key", "component")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a rule ensemble learnt from the labels that are not held out."""
    return quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise all documents and give every piece its place in a training sequence."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the byte strings that earlier documents hold."""
    return substring_dedup.remove_repeated_strings(table(spark, root, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, root, "pages"))


def alike_documents(spark: SparkSession, root: str) -> DataFrame:
    """The number of shingles of every document and the smallest id of its group of nearly equal ones."""
    return shingle_join.shingle_groups(table(spark, root, "documents")).drop("key", "component")


def vector_codes_by_part(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of eight entries, with the error that this makes."""
    return vector_codes.compress_vectors(table(spark, root, "embeddings"))
