"""Built-in jobs for a parcel carrier's tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also take ``output_dir`` and can be safely resumed or rerun with the same directory. The ``*_SQL``
constant after each job is the DuckDB reference query that the tests compare its result against.
"""
