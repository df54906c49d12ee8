"""Daily price-bar portfolio analytics on Spark.

The package validates landed market-data responses, keeps the decoded bars in a
Parquet store partitioned by portfolio, and answers portfolio questions (top
gainer, buy-and-hold value, compound monthly growth, worst week and more) with
DataFrame operators built from Spark's own expressions.

Layout:

* ``schemas``    declared schemas of every input table
* ``functions``  column expressions: calendar fields, date checks, metrics
* ``sources``    readers of the input tables and the bar store, store writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming jobs over landed responses
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
__version__ = "0.1.0"
