"""Batch jobs and reports, each a function of ``(spark, source)`` that returns a DataFrame.

``source`` is a :class:`~aftercare.sources.lake.Lake`, or the path of an extract: a directory with one
``<table>.parquet`` per source table, which is read in place of the Bronze layer.
"""
