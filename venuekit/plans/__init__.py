"""Complete jobs over a folder of landed tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
reads the tables it needs from ``data_dir`` and returns a DataFrame with flat
columns. Jobs that keep tables or files between runs write below the shared
folder named by ``spark.checkpoint.dir``.
"""
