"""Predefined queries for each job.

Every public function in the query modules takes ``(spark, tables)`` and returns a DataFrame.
``tables`` is a directory of Parquet tables, or the paths to a site's own dated directories and text files;
see :mod:`loglocus.sources.tables`. Queries that write data also take ``output``, which defaults to
a temporary directory on the cluster's shared storage that lasts for the lifetime of the application.

Most queries have a matching ``..._SQL`` constant: a simple, unoptimized reference implementation
in DuckDB SQL. The tests compare the two results.
"""

from datetime import date

# Default reporting month for monthly queries, and the date on which its directory is published.
YEAR, MONTH = "2018", "07"
RUN_DATE = date(2018, 8, 5)
