"""Named jobs: each takes ``(spark, data_root)`` and returns a DataFrame.

``data_root`` is a folder holding the service's tables as ``<name>.parquet``.
"""
