"""Ready-made jobs: each reads the landed tables under a data folder and returns its result.

Every job is a function ``(spark, data_dir) -> DataFrame``.
"""
