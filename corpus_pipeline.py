"""Prepare a corpus of documents for training: filter, clean, deduplicate, encode.

Every stage takes the documents that the one before it kept and returns documents with the
same columns; the last one returns token ids. Rows without doc_id cannot be followed from
stage to stage and are left out by the first. Column ``n_chars``, where there is one, stays
the length of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, contamination, near_duplicates, outliers, site_lines
from ledgerlens.llm.jobs import ranks_file
from ledgerlens.llm.storage import stored


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_fitting_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not fit their source."""
    return _only(docs, outliers.judge_quality(docs).where("kept"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that more than a tenth of a source's documents have, except in the first.
    So texts of which there are many copies are still whole when one of them is chosen."""
    cleaned = site_lines.drop_site_lines(docs, "source", "text", first_by="doc_id")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    return _only(docs, near_duplicates.near_duplicate_groups(docs).where("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _only(docs, contamination.benchmark_hits(docs, benchmark).where("n_hit = 0"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit numbers."""
    return byte_bpe.encode(docs, ranks_file()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_fitting_texts),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
