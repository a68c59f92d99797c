"""ledgerlens: batch and streaming analytics for multi-tenant trading-game data on Spark.

The library turns the rules of a turn-based trading game (resource ledgers, period
closes, request settlement, chat moderation) into DataFrame jobs that process every
game at once. Sub-packages:

* ``sources``   declared schemas and readers for the relational tables and documents
* ``functions`` column expressions shared by the jobs
* ``operators`` reusable DataFrame operators (capped running balances, ordered folds,
                dense ids, constraint checks, ordered settlement passes)
* ``plans``     the jobs themselves, each a function from DataFrames to a DataFrame
* ``streaming`` Structured Streaming versions of the message and ledger jobs
* ``jobs``      entry points of the form ``job(spark, data_dir)`` that read a data folder
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs", "session"]
