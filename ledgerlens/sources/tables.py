"""Readers for the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import STORED_TABLES, TABLE_KEYS, TABLE_SCHEMAS
from ledgerlens.sources.state import Version, versions


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read one stored table with its declared schema (Parquet)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


class Tables:
    """Lazy access to the tables of one data folder, or to the latest version of a folder with
    game state (see ``sources.state``).

    ``raw(name)`` is the table as stored, repeats included. The named accessors
    return the table with repeated rows collapsed to one copy per key, which is what
    nearly every job wants; since repeats are exact copies, deduplicating on the key
    is enough and cheaper than comparing whole rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        # Message and chat times are UTC instants and reports bucket them by UTC day
        # and hour, so the session must read and print times in UTC.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.version = (versions(spark, data_dir) or [self._stored()])[-1]

    def _stored(self) -> Version:
        return Version(0, None, {name: [table_path(self.data_dir, name)] for name in STORED_TABLES})

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.version.tables[name], name)

    def distinct(self, name: str) -> DataFrame:
        return self.raw(name).dropDuplicates(TABLE_KEYS[name])

    def catalog(self) -> DataFrame:
        return self.distinct("resource_catalog")

    def rounds(self) -> DataFrame:
        return self.raw("rounds")

    def countries(self) -> DataFrame:
        return self.distinct("countries")

    def balances(self) -> DataFrame:
        return self.distinct("balances")

    def memberships(self) -> DataFrame:
        return self.distinct("memberships")

    def achievements(self) -> DataFrame:
        return self.distinct("achievements")

    def building_lines(self) -> DataFrame:
        return self.raw("building_lines").distinct()

    def transports(self) -> DataFrame:
        return self.raw("transports")

    def requests(self) -> DataFrame:
        return self.distinct("game_requests")

    def ledger(self) -> DataFrame:
        return self.distinct("resource_ledger")

    def messages(self) -> DataFrame:
        return self.distinct("messages")

    def chats(self) -> DataFrame:
        return self.raw("chats")
