"""Jobs that bind a folder of traffic tables to the operators.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that write
their result place it under a fresh folder inside the session's
``spark.checkpoint.dir`` (a folder shared by the cluster) unless told otherwise.
"""
