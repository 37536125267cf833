"""tradeflow: customs import declaration analytics on Apache Spark.

The library turns raw monthly declaration lines into a typed, partitioned
table and answers the dashboard's catalogue of reports as Spark DataFrames.

Sub-packages:

* ``functions`` -- Column-level helpers (amount and date parsing, text keys).
* ``sources``   -- readers for the declaration lines and the dimension tables.
* ``operators`` -- reusable DataFrame operators (normalise, decode, filter,
  exact quantiles, profiles, text similarity).
* ``plans``     -- the named reports and jobs, each a function of DataFrames,
  plus thin ``(spark, folder)`` entry points that read a table folder.
* ``streaming`` -- the file-arrival load as a Structured Streaming query.
"""

__version__ = "0.1.0"
