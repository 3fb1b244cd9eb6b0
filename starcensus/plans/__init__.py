"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` points to a ``sources.dataset.Dataset`` and is treated as read-only. A query that wraps
a job runs it on a scratch catalog and returns its output. Where a result can be expressed in plain
SQL, ``sql/<name>.sql`` provides a DuckDB reference query, and the tests compare the two.
"""
