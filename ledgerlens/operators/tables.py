"""Writing result tables.

Results are written to new folders, never over their inputs: Parquet tables are
immutable, and a job that dies half-way must leave its inputs readable so a rerun
produces the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import scratch_path

ROWS_PER_TASK = 250_000


def output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """``out_dir`` when given, else a fresh folder under the shared work folder."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, label)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing a previous attempt of this same run) and
    return the written table, so callers continue from stored data, not lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a table in the shared work folder and reading
    it back.

    Iterative jobs use this between steps: the re-read table starts a fresh plan, with
    no lineage and no constraints carried from earlier steps (checkpointed relations
    keep theirs, and those sets grow step after step)."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *keys: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as its size needs, about ``rows`` rows each.
    Groupings by ``keys``, or by these and more columns, need no further shuffle, and the memory
    of a task stays the same however large ``df`` is."""
    return df.repartition(1 + df.count() // rows, *keys)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table folder (new files beside the existing ones)."""
    df.write.mode("append").parquet(path)


def apply_defaults(df: DataFrame, schema, defaults: dict) -> DataFrame:
    """Shape rows to ``schema``: columns the rows omit take their default (a value or
    a Column such as the clock); columns present keep their values, nulls included."""
    from pyspark.sql import functions as F

    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            expr = value if isinstance(value, F.Column) else F.lit(value)
            cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def keyed_update(table: DataFrame, changes: DataFrame, keys: list[str], updates: dict) -> DataFrame:
    """Rows of ``table`` matched by ``keys`` in ``changes`` get ``updates``
    (column -> expression over the joined row); unmatched rows and unmatched
    changes are left alone. ``changes`` must hold one row per key."""
    from pyspark.sql import functions as F

    marked = changes.withColumn("_matched", F.lit(True))
    joined = table.join(marked, keys, "left")
    out = [F.when(F.col("_matched"), updates[c]).otherwise(table[c]).alias(c) if c in updates else
           (F.col(c) if c in keys else table[c]) for c in table.columns]
    return joined.select(*out)


def keyed_delete(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` without the rows whose key appears in ``keys_df``."""
    return table.join(keys_df.select(*keys).distinct(), keys, "left_anti")
