"""Jobs: each reads the tables of a folder and returns the result DataFrame.

Every job takes ``(spark, root)``, where ``root`` is a folder holding
the stored tables as ``<table>.parquet``, plus keyword parameters with
defaults.  Jobs that write tables take the output folder as a keyword
and otherwise write under ``spark.checkpoint.dir``.
"""
