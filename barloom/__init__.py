"""barloom: market-bar analytics as Spark DataFrame jobs.

The library turns landed vendor price fetches into a validated silver bar
table, SQL-style marts, technical indicators, price-gap signals, point-in-time
model features and forecast evaluations.  Every step is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain and work is
partitioned by symbol.

Layout:

- ``sources``   reading landed tables and writing snapshot tables
- ``functions`` column expressions (calendar encodings, parsers, names)
- ``operators`` DataFrame -> DataFrame steps (silver, indicators, gaps, ...)
- ``plans``     named jobs that read a table folder and return a result
- ``streaming`` incremental merge of new fetch batches into silver bars
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
