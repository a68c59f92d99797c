"""Tables that an operator writes between its steps.

They go to the folder that the cluster names in ``spark.checkpoint.dir``, which all
executors share, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_written: list[tuple[str, DataFrame]] = []


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. Without one, a session that runs on this machine
    alone gets a temporary folder; on a cluster that is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = "file://" + tempfile.mkdtemp(prefix="llm-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return that table.

    Spark deletes the shuffle files of a finished step when the driver collects its
    garbage, which can take long. Collecting it here keeps the disk use of a job near that
    of its largest step, provided that callers hold no table of the steps before."""
    spark, schema = df.sparkSession, df.schema
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    table = spark.read.schema(schema).parquet(path)
    _written.append((path, table))
    del df
    spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)  # its events hold the finished plan
    for _ in range(2):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.3)
    return table


def drop(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned in this process, once no later step reads them."""
    for entry in [entry for entry in _written if any(entry[1] is table for table in tables)]:
        _written.remove(entry)
        _delete(entry[1].sparkSession, entry[0])


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def discard(spark: SparkSession) -> None:
    """Delete the tables that ``stored`` wrote in this process. Call it once the results
    that were derived from them are themselves written."""
    while _written:
        _delete(spark, _written.pop()[0])
