"""tripyard: Spark-native batch and streaming analytics for yellow-taxi trip records.

The package loads monthly trip files incrementally into a raw table, reconciles
their schema drift, records which file each row came from, filters invalid trips
into a clean table and answers demand, revenue and operations questions over it.

Layout:

* ``schema``      canonical trip schema and the conforming projection
* ``functions``   column expressions: calendar parts, labels, exact measures
* ``operators``   DataFrame to DataFrame building blocks: quality filter, zone joins
* ``sources``     reading the landed tables, the landing listing and trip files
* ``plans``       the analytical views and reports, each a DataFrame function
* ``warehouse``   jobs that write tables: incremental load, clean rebuild, refresh
* ``streaming``   Structured Streaming variants of the load and the daily views
* ``jobs``        one callable per named job taking ``(spark, tables_dir)``
* ``__main__``    command line: refresh, view export, streaming load
"""

__version__ = "0.1.0"
