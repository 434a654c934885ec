"""Jobs over a data-set folder: each reads the tables it needs and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables (``<base>/<table>.parquet``).
"""
