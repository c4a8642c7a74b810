"""End-to-end queries over a folder of tables.

Each query is a function ``(spark, folder) -> DataFrame`` reading the tables
it needs from ``folder``.  Batch queries return lazy DataFrames; streaming
queries run their stream over the whole input, then return the delivered
output read back from its sink.
"""
