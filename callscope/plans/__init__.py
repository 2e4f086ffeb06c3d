"""Runnable jobs: each reads the tables under a corpus root and returns a DataFrame.

Every job has the signature ``job(spark, root)``; ``root`` is the folder
holding the Parquet tables (``meeting_info.parquet`` and so on).
"""
