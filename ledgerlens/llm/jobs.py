"""Reports of the corpus operators over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (byte_bpe, contamination, factor_dedup, fill_in_middle, licenses, near_duplicates, outliers,
                            quality_scores, site_lines, suffix_index, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """The vocabulary of the byte-level tokenizer, in ``folder`` or else TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier document holds."""
    return factor_dedup.factor_report(_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without strings of 400 bytes that occur more than once."""
    return suffix_index.suffix_report(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contamination.leak_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token ids, and decoded again."""
    return byte_bpe.round_trip_report(_table(spark, data_dir, "documents"), ranks_file())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their shingles."""
    return near_duplicates.group_report(_table(spark, data_dir, "documents"))


def pages_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of web pages without the lines that their site repeats."""
    return site_lines.clean_pages(_table(spark, data_dir, "pages"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents name."""
    return licenses.licence_report(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether they fit its language and source."""
    return outliers.quality_report(_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_scores.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their middle moved to the end, and rebuilt again."""
    return fill_in_middle.middle_report(_table(spark, data_dir, "documents"))
