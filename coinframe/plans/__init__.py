"""Runnable jobs. Each takes ``(spark, data_dir)`` plus keyword parameters whose
defaults are the production values, reads the tables it needs from
``data_dir`` and returns a DataFrame (writing jobs return what they read back).
"""
