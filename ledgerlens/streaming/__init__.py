"""Structured Streaming jobs over arriving messages and ledger entries."""
