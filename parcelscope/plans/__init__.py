"""Named queries: functions of ``(spark, data_dir)`` that run the library on a directory of Parquet tables.

Queries that write output use a new scratch directory and return the data read back from it. To keep the
output, call the underlying job with your own directory.
"""
