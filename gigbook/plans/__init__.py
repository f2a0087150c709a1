"""The concert jobs, built from ``functions``, ``operators`` and ``sources``.

Each module offers DataFrame-level functions and, for running against a
folder of Parquet tables, functions of ``(spark, folder)``.
"""
