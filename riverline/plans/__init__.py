"""Named queries and whole jobs over a folder of landed tables.

Each query function takes ``(spark, folder)`` and returns a DataFrame; the
folder holds one Parquet file per table (``gauge_history.parquet`` ...).
"""
