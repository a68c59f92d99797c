"""Per-batch output folders and reading the current rows back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Latest row per key by ``batch_id`` (an aggregate, no sort of the whole table)."""
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def previous_batches(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when there are none."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        return None
    return df.filter(F.col("batch_id") < batch_id)
