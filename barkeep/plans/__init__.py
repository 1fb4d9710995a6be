"""Jobs: each reads the input tables from a folder and returns its result.

Every job function takes ``(spark, tables_dir)``; ``tables_dir`` holds the
input tables as ``<name>.parquet``. Jobs that maintain an archive, a state
table or a quarantine write them as new folders under the session's shared
folder (``spark.checkpoint.dir``) and return what reads back.
"""
