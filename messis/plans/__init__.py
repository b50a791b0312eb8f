"""Named queries and end-to-end jobs.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes operators; jobs also write
their outputs to a folder they are given.
"""
