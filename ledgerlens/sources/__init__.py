"""Declared schemas and readers for the game tables and chat documents."""

from ledgerlens.sources.schemas import TABLE_SCHEMAS, MESSAGE_SCHEMA, CHAT_SCHEMA
from ledgerlens.sources.tables import Tables, read_table

__all__ = ["TABLE_SCHEMAS", "MESSAGE_SCHEMA", "CHAT_SCHEMA", "Tables", "read_table"]
