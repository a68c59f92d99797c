"""Game state as a series of versions that jobs hand on.

A version says for every table which folders hold its rows. Tables that a step changed have a
new folder, tables that only grow have one more, and the others keep theirs; so a long ledger
is never copied. A step writes its folders first. Then one small file, put in place by a
single rename, adds the version to the log. Until that happens, readers see the version
before, and what an unfinished run has written belongs to none.

Each version has the key of its run. A repeated run finds its key in the log and has nothing
left to do. Only one run at a time may add versions to a folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG = "versions"
LOG_SCHEMA = "version long, run_key string, tables map<string, array<string>>"


@dataclass(frozen=True)
class Version:
    """One state of all tables: its number, the run that made it, and the folders by table."""

    number: int
    run_key: str | None
    tables: dict[str, list[str]]


def versions(spark: SparkSession, folder: str) -> list[Version]:
    """All versions in ``folder``, oldest first; none if it holds no state."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).json(f"{folder.rstrip('/')}/{LOG}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((Version(*row) for row in rows), key=lambda version: version.number)


def write_version(spark: SparkSession, folder: str, before: Version, run_key: str, changed: dict[str, DataFrame],
                  added: dict[str, DataFrame]) -> Version:
    """Write the version that follows ``before``: ``changed`` replaces whole tables, ``added``
    holds new rows for others. All of it counts, or nothing does."""
    folder, number = folder.rstrip("/"), before.number + 1
    place = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"
    tables = dict(before.tables)
    for name, rows in {**changed, **added}.items():
        path = f"{place}/{name}.parquet"
        rows.write.parquet(path)
        tables[name] = [*(before.tables.get(name, []) if name in added else []), path]
    log = spark.createDataFrame([(number, run_key, tables)], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").json(f"{folder}/{LOG}")
    return Version(number, run_key, tables)
