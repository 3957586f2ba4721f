"""vendalake: move a legacy sales table into a partitioned data lake and report on it, on Spark.

The package is organised the way the work flows:

* ``sources``   - reading the extract and the masters, JDBC tables, the partitioned lake table.
* ``functions`` - column expressions: strict date parsing, money rounding, period labels.
* ``operators`` - DataFrame-to-DataFrame steps: cleaning to silver, contracts, reports,
                  rankings, audits, the change feed.
* ``plans``     - whole jobs that take a source folder and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and change-feed jobs.
"""

__version__ = "0.1.0"
