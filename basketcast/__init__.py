"""basketcast: purchase prediction from e-commerce behaviour logs, on Spark.

Given a log of user actions (view, favourite, cart, buy) and an item catalog,
the package builds behavioural feature tables, predicts "carted but not bought"
purchases over several look-back windows, backtests them, turns events into
time-decayed ratings and recommends items with a two-stage (category, then
item) matrix-factorisation model.

Every operator is a function from DataFrames to DataFrames built on Spark's
DataFrame, SQL, Structured Streaming and ML APIs:

- ``basketcast.sources``   readers, writers, model and versioned-table storage
- ``basketcast.functions`` column expressions shared by the operators
- ``basketcast.operators`` the relational operators (features, cart rule, ...)
- ``basketcast.plans``     end-to-end jobs that read named tables from a folder
- ``basketcast.streaming`` incremental versions of ingest, cart rule and counts
"""

__version__ = "0.1.0"
