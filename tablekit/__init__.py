"""tablekit: everyday batch and streaming table work expressed with Spark's own DataFrame API.

Every function takes a caller-supplied ``SparkSession`` or ``DataFrame`` and returns a lazy
``DataFrame`` or ``Column``, so the work stays in Catalyst and Tungsten: filters and column
pruning reach the Parquet scan, aggregates run partial then final, and nothing passes whole
through the driver unless the caller asks for it (:func:`tablekit.sinks.collect_to_client`).

Sub-packages:

- ``sources``   sequences, warehouse tables, Parquet and CSV readers, CSV export files
- ``sinks``     Parquet and lossless CSV writers, client fetch
- ``catalog``   databases, saved tables, temporary views and SQL
- ``functions`` column expressions: checked arithmetic, remainders, text, clock, random,
                exact sums of doubles
- ``operators`` select, derive, filter, join, group, sort, limit, sample
- ``plans``     the reports and jobs built from the operators
- ``streaming`` the same jobs kept up to date as rows or files arrive
"""

__version__ = "0.1.0"
